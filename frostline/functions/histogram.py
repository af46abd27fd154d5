"""Cumulative latency histograms.

A histogram has one count column per bucket, `at_most_1` to `at_most_N`, and the last one counts every
request. Scalar columns allow hash aggregation and whole-stage codegen, and histograms merge by addition.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.config import LATENCY_BUCKET_BOUNDS

PANEL_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


@dataclass(frozen=True)
class Histogram:
    """Bucket layout defined by finite, strictly increasing upper `bounds`, plus a final +Inf bucket."""

    bounds: tuple[float, ...] = LATENCY_BUCKET_BOUNDS

    def __post_init__(self) -> None:
        if not self.bounds or any(
            low >= high for low, high in pairwise((0.0, *self.bounds, float("inf")))
        ):
            raise ValueError(
                f"bucket bounds must be positive, finite and rising: {self.bounds}"
            )

    @property
    def columns(self) -> list[str]:
        """Names of the count columns, from the lowest bucket to the +Inf bucket."""
        return [f"at_most_{bucket}" for bucket in range(1, len(self.bounds) + 2)]

    @property
    def total(self) -> str:
        """Name of the column holding the total request count."""
        return self.columns[-1]

    def count(self, latency_col: str) -> list[Column]:
        """Return aggregate expressions that build the histogram from per-request latencies."""
        count_exprs = [
            f"count_if({latency_col} <= {bound}D)" for bound in self.bounds
        ] + ["count(*)"]
        return [
            F.expr(f"{expr} AS {name}")
            for expr, name in zip(count_exprs, self.columns, strict=True)
        ]

    def merge(self) -> list[Column]:
        """Return aggregate expressions that merge histograms by summing their bucket counts."""
        return [F.expr(f"sum({name}) AS {name}") for name in self.columns]

    def quantile(self, q: float) -> Column:
        """Estimate the `q`-quantile by linear interpolation within its bucket, capped at the last finite bound."""
        rank = f"{q}D * {self.total}"
        edges = zip((0.0, *self.bounds), ("0", *self.columns[:-1]), strict=True)
        branches = (
            f"WHEN {n_high} >= {rank} THEN {low}D + {high - low}D * ({rank} - {n_low}) / ({n_high} - {n_low})"
            for (low, n_low), (high, n_high) in pairwise(edges)
        )
        return F.expr(f"CASE {' '.join(branches)} ELSE {self.bounds[-1]}D END")

    def panel_quantiles(self) -> list[Column]:
        """Return the p50, p95 and p99 columns shown on the dashboard."""
        return [self.quantile(q).alias(name) for name, q in PANEL_QUANTILES.items()]


LATENCY_HISTOGRAM = Histogram()

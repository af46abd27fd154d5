"""The common storage format for all fitted models, and helpers for loading them from named slots."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.config import FEATURES
from frostline.errors import MissingModelError
from frostline.models.trees import LeafIndex, Node, Tree

PRIMARY, FALLBACK = "primary", "fallback"

# Models are sent to every task, so their size is validated before they are collected to the driver.
MAX_NODES = 1_000_000
MAX_SLOTS = 64


@dataclass(frozen=True)
class Model:
    """An additive model: intercept `base`, plus the features weighted by `weights`, plus one leaf value per tree."""

    model_id: str
    base: float
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    trees: tuple[Tree, ...] = ()

    def __post_init__(self) -> None:
        if len(self.weights) != len(FEATURES):
            raise ValueError(
                f"model {self.model_id} has {len(self.weights)} weights for {len(FEATURES)} inputs"
            )
        if sum(map(len, self.trees)) > MAX_NODES:
            raise ValueError(f"model {self.model_id} has more than {MAX_NODES} nodes")

    @cached_property
    def _leaf_index(self) -> LeafIndex:
        return LeafIndex(self.trees)

    def predict(self, inputs: ArrayLike) -> np.ndarray:
        """Predict one temperature per row of eleven features."""
        inputs = np.asarray(inputs)
        return (
            self.base
            + (inputs * self.weights).sum(axis=1)
            + self._leaf_index.sum(inputs)
        )

    def first_trees(self, n_trees: int, model_id: str) -> "Model":
        """Return a copy of the model truncated to its first `n_trees` trees."""
        return replace(self, model_id=model_id, trees=self.trees[:n_trees])

    def to_record(self) -> dict[str, Any]:
        """Serialise the model to a model table row."""
        return {
            "model_id": self.model_id,
            "base": self.base,
            "weights": self.weights,
            "trees": self.trees,
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Model":
        """Deserialise a model from a model table row."""
        trees = tuple(tuple(Node(**node) for node in tree) for tree in record["trees"])
        return cls(record["model_id"], record["base"], tuple(record["weights"]), trees)


def _collect_model_records(models: DataFrame) -> list[dict[str, Any]]:
    size_error_sql = (
        f"raise_error(concat('model ', model_id, ' has more than {MAX_NODES} nodes'))"
    )
    validated_df = models.withColumn(
        "trees",
        F.expr(f"IF(size(flatten(trees)) > {MAX_NODES}, {size_error_sql}, trees)"),
    )
    records = validated_df.limit(MAX_SLOTS + 1).toArrow().to_pylist()
    if len(records) > MAX_SLOTS:
        raise ValueError(f"a model table may have at most {MAX_SLOTS} slots")
    return records


def load_model(models: DataFrame) -> Model:
    """Load the model from a single-row table."""
    (record,) = _collect_model_records(models)
    return Model.from_record(record)


def load_slots(saved_models: DataFrame) -> dict[str, Model]:
    """Load all saved models, keyed by slot."""
    return {
        record["slot"]: Model.from_record(record)
        for record in _collect_model_records(saved_models)
    }


def load_serving_model(saved_models: DataFrame) -> Model:
    """Load the primary model if present, otherwise the fallback. Raises `MissingModelError` if neither exists."""
    records = {
        record["slot"]: record
        for record in _collect_model_records(
            saved_models.filter(F.col("slot").isin(PRIMARY, FALLBACK))
        )
    }
    if not records:
        raise MissingModelError(
            f"no model is saved as {PRIMARY!r} or {FALLBACK!r}; run the training job first"
        )
    return Model.from_record(records.get(PRIMARY) or records[FALLBACK])

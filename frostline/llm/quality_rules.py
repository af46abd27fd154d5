"""Quality rules: two fixed limits, then robust multivariate outliers per language and source. In SQL only.

A group's centre and covariance are minimum-covariance-determinant estimates, found by concentration steps
(Rousseeuw and Van Driessen, 1999) over all its documents. Most clean texts have no symbol and no repeated line,
which would make the covariance singular, so it is regularised by a fixed least spread (Boudt et al., 2020).
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.frames import (
    join_document_attributes,
    broadcast_if_small,
    get_unused_column_name,
    text_or_empty,
)
from frostline.llm.scratch import (
    TableSaver,
    get_table_stats,
    save_table,
    scratch_tables,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# The transformed statistics, each with the least standard deviation that any group is granted.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / (n_lines + 1))": 0.18,
    "sqrt(n_repeat_words / n_words)": 0.13,
}
# Distances are ranked in rings that widen by this many steps per factor of e, so that no task sorts a group.
DISTANCE_BINS = 128
REWEIGHTING_COVERAGE = 0.975

_ESTIMATES_PER_FILE = 200_000
_FEATURE_INDICES = range(len(FEATURES))
_FEATURE_INDEX_PAIRS = [(i, j) for i in _FEATURE_INDICES for j in range(i + 1)]
_MOMENTS = {
    **{f"m{i}": f"x{i}" for i in _FEATURE_INDICES},
    **{f"m{i}{j}": f"x{i} * x{j}" for i, j in _FEATURE_INDEX_PAIRS},
}


@dataclass(frozen=True)
class RuleSettings:
    """`support` is the share of a group that its estimate rests on; `coverage` of normal data would be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    group_by: tuple[str, ...] = ("lang", "source")
    support: float = 0.75
    coverage: float = 0.9999
    max_steps: int = 30
    tolerance: float = 1e-3


def chi_square_cdf(limit: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    powers = (degrees / 2 + n for n in range(400))
    return sum(
        math.exp(power * math.log(limit / 2) - limit / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(share: float) -> float:
    """The squared distance within which `share` of normally distributed feature vectors lie."""
    low, high = 0.0, 200.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, len(FEATURES)) < share
            else (low, middle)
        )
    return high


def _compute_consistency_factor(share: float) -> float:
    """By how much the central `share` of normal data understates the covariance."""
    return share / chi_square_cdf(chi_square_quantile(share), len(FEATURES) + 2)


def _row_hash(settings: RuleSettings) -> Column:
    return F.xxhash64(_group_hash(settings), text_or_empty())


def _group_hash(settings: RuleSettings) -> Column:
    return F.xxhash64(
        F.to_json(F.struct(*(F.col(name).cast("string") for name in settings.group_by)))
    )


def compute_text_statistics(docs: DataFrame, **carried: Column) -> DataFrame:
    """The `carried` columns, the five `STATISTICS`, and `n_lines`, the lines with a word. Nothing is shuffled.

    Repeated 3-word windows are found by sorting: first all windows as numbers that hold a hash above the place,
    then, as text, only those whose hash recurs.
    """
    recurs = "filter({0}, (w, i) -> {1} IN ({2}, {3}))"
    hash_recurs = recurs.format(
        "hashed",
        *(f"{w} >> 31" for w in ("w", "get(hashed, i - 1)", "get(hashed, i + 1)")),
    )
    text_recurs = recurs.format(
        "alike", "w.text", "get(alike, i - 1).text", "get(alike, i + 1).text"
    )
    hashed = "(w, i) -> xxhash64(w, words[i + 1], words[i + 2]) << 31 | i"
    places = f"transform({hash_recurs}, w -> int(w & {2**31 - 1}))"
    spelled = "i -> named_struct('text', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'place', i)"
    covered = f"flatten(transform({text_recurs}, w -> sequence(w.place, w.place + 2)))"
    return (
        docs.select(
            *(column.alias(name) for name, column in carried.items()),
            F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias(
                "words"
            ),
            F.filter(
                F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
            ).alias("lines"),
            F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
        )
        .selectExpr(
            "*",
            f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), {hashed})) AS hashed",
        )
        .selectExpr("*", f"sort_array(transform({places}, {spelled})) AS alike")
        .selectExpr(
            *carried,
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            "n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct({covered}))) AS n_repeat_words",
            "bigint(size(lines)) AS n_lines",
        )
    )


def _with_cholesky_factors(moments: DataFrame, inflation: float = 1.0) -> DataFrame:
    """Add the Cholesky factor `l` of each regularised covariance, and the logarithm of its determinant."""
    factor = []
    for i, j in _FEATURE_INDEX_PAIRS:
        rest = f"{inflation}D * (m{i}{j} - m{i} * m{j})" + "".join(
            f" - l{i}{k} * l{j}{k}" for k in range(j)
        )
        least = list(FEATURES.values())[i] ** 2
        factor.append(
            f"sqrt({rest} + {least}D) AS l{i}{i}"
            if i == j
            else f"({rest}) / l{j}{j} AS l{i}{j}"
        )
    return moments.selectExpr(
        "*",
        *factor,
        " + ".join(f"2 * ln(l{i}{i})" for i in _FEATURE_INDICES) + " AS log_det",
    )


def _with_mahalanobis_distance(points: DataFrame, ellipsoids: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis `distance` from each of the group's saved ellipsoids, by forward substitution."""
    solved = [
        f"(x{i} - m{i}{''.join(f' - l{i}{k} * z{k}' for k in range(i))}) / l{i}{i} AS z{i}"
        for i in _FEATURE_INDICES
    ]
    size = get_table_stats(ellipsoids)["n_rows"] * len(ellipsoids.columns)
    joined = points.join(broadcast_if_small(ellipsoids, size), "group", "left")
    return joined.selectExpr(
        "*",
        *solved,
        " + ".join(f"z{i} * z{i}" for i in _FEATURE_INDICES) + " AS distance",
    )


def _build_moment_aggregates() -> list[Column]:
    return [F.expr(f"avg({value}) AS {name}") for name, value in _MOMENTS.items()]


def _compute_initial_estimates(points: DataFrame) -> DataFrame:
    """Two starts per group: its ordinary estimate, and the least spread around its medians."""
    ordinary = points.groupBy("group").agg(*_build_moment_aggregates())
    medians = points.groupBy("group").agg(
        *(
            F.percentile_approx(f"x{i}", 0.5, 1_000).alias(f"m{i}")
            for i in _FEATURE_INDICES
        )
    )
    ball = medians.selectExpr(
        "*", *(f"m{i} * m{j} AS m{i}{j}" for i, j in _FEATURE_INDEX_PAIRS)
    )
    return reduce(
        DataFrame.union,
        (
            start.withColumn("start", F.lit(n))
            for n, start in enumerate([ordinary, ball])
        ),
    )


def _run_concentration_step(measured: DataFrame, support: float) -> DataFrame:
    """The moments of each group's nearest points. The points of the ring on the border share the places left."""
    ring = F.floor(DISTANCE_BINS * F.log1p("distance")).alias("ring")
    rings = measured.groupBy("group", "start", ring).agg(
        F.count("*").alias("n"), *_build_moment_aggregates()
    )
    estimate = Window.partitionBy("group", "start")
    total = F.sum("n").over(estimate)
    nearer = F.sum("n").over(estimate.orderBy("ring")) - F.col("n")
    places = F.greatest(
        F.ceil(support * total), F.floor((total + len(FEATURES) + 1) / 2)
    )
    return (
        rings.withColumn("taken", F.least("n", places - nearer))
        .filter("taken > 0")
        .groupBy("group", "start")
        .agg(
            *(
                F.expr(f"sum(taken * {name}) / sum(taken) AS {name}")
                for name in _MOMENTS
            )
        )
    )


def fit_min_covariance_determinant(
    points: DataFrame, settings: RuleSettings, save: TableSaver = save_table
) -> DataFrame:
    """Per `group` of `points` (`x0`, `x1`, ...), the means `m0`, ... and mean products `m00`, ... of its core.

    No step raises a determinant. They go on until the mean logarithm falls by less than the tolerance.
    """
    estimates = save(_with_cholesky_factors(_compute_initial_estimates(points)))
    before = math.inf
    n_files = math.ceil(get_table_stats(estimates)["n_rows"] / _ESTIMATES_PER_FILE)
    for _ in range(settings.max_steps if n_files else 0):
        moments = _run_concentration_step(
            _with_mahalanobis_distance(points, estimates), settings.support
        ).repartition(n_files)
        estimates = save(_with_cholesky_factors(moments), log_det=F.avg("log_det"))
        if before - (now := get_table_stats(estimates)["log_det"]) < settings.tolerance:
            break
        before = now
    best = F.min_by(F.struct(*_MOMENTS), F.struct(F.round("log_det", 9), "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def _fit_robust_covariance(points: DataFrame, settings: RuleSettings) -> DataFrame:
    """Estimate each group once more, from all points that are near its core."""
    with scratch_tables(points.sparkSession) as save:
        cores = save(
            _with_cholesky_factors(
                fit_min_covariance_determinant(points, settings, save),
                _compute_consistency_factor(settings.support),
            )
        )
        near = _with_mahalanobis_distance(points, cores).filter(
            F.col("distance") <= chi_square_quantile(REWEIGHTING_COVERAGE)
        )
        return save_table(
            _with_cholesky_factors(
                near.groupBy("group").agg(*_build_moment_aggregates()),
                _compute_consistency_factor(REWEIGHTING_COVERAGE),
            )
        )


def evaluate_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """One row per input row: `doc_id`, the `STATISTICS`, `base_failed`, `kept`, `distance` and `row_hash`.

    A text fails the base rules if it is too short, as null and empty ones are, or too repetitive. It then has no
    `distance` and no part in any estimate. The others are kept unless their squared distance is beyond the
    chi-square limit. A null language or source is a value like any other, and a group of five or fewer rejects
    none. Repeated rows all count and get equal verdicts. Other columns are ignored. An empty table stays empty.
    """
    counted = compute_text_statistics(
        docs,
        doc_id=F.col("doc_id"),
        group=_group_hash(settings),
        row_hash=_row_hash(settings),
    )
    failed = f"n_words < {max(1, settings.min_words)} OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words"
    features = (
        f"IF(base_failed, NULL, {feature}) AS x{i}"
        for i, feature in enumerate(FEATURES)
    )
    points = save_table(counted).selectExpr("*", f"{failed} AS base_failed", *features)

    ellipsoids = _fit_robust_covariance(points.filter("NOT base_failed"), settings)
    kept = f"coalesce(distance <= {chi_square_quantile(settings.coverage)}D, NOT base_failed) AS kept"
    measured = _with_mahalanobis_distance(points, ellipsoids)
    return measured.selectExpr(
        "doc_id", *STATISTICS, "base_failed", kept, "distance", "row_hash"
    )


def filter_by_quality_rules(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """The rows that `quality_verdicts` keeps, unchanged. Rows with a null or a shared id go by their own verdicts."""
    rejected = save_table(
        evaluate_quality_rules(docs, settings)
        .filter("NOT kept")
        .select("doc_id", "row_hash")
        .distinct()
    )
    rejection = get_unused_column_name(docs, "rejection")
    marked = join_document_attributes(
        docs, rejected, rejection, _row_hash(settings), rejected.count()
    )
    return marked.filter(F.col(rejection).isNull()).drop(rejection)

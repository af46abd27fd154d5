"""Batch evaluation of logged API requests, each with its own unvalidated parameters.

A hot series has many requests and many forecasts, so the two are never joined on series alone. Queries are
deduplicated, evaluated once, and matched to their rows through equi-joins on timestamp string prefixes.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.measures import round_gauge_value
from frostline.functions.periods import like_pattern
from frostline.functions.timestamps import TIMESTAMP_STRING_LENGTH, time_text
from frostline.operators.accuracy import match_latest_forecasts
from frostline.operators.forecast_log import get_latest_forecasts
from frostline.operators.joins import SALTS, salted_join
from frostline.session import materialize

FORECAST_ENDPOINT = "/predictions"
MONITORING_ENDPOINT = "/monitoring/data"

# Prefix lengths of `YYYY-MM-DD HH:MM:SS` for each time unit: all time, year, month and day.
_ALL, _YEAR, _MONTH, _DAY = 0, 4, 7, 10
_TIME_UNITS = (_DAY, _MONTH, _YEAR, _ALL)
_DAILY_AGGREGATES = {
    "n_forecasts": "count(*)",
    "first_target": "min(target_ts)",
    "last_target": "max(target_ts)",
    "total": "sum(predicted)",
    "n_filled": "count(predicted)",
}


def answer_lookups(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the count, time range and mean of the latest forecasts matching each forecast request's `date_prefix`."""
    query_keys = ["series_id", "prefix"]
    forecast_requests = requests.filter(
        (F.col("endpoint") == FORECAST_ENDPOINT) & F.isnotnull("series_id")
    ).selectExpr("request_id", "series_id", "coalesce(date_prefix, '') AS prefix")
    queries = materialize(
        _with_prefix_unit(forecast_requests.select(*query_keys).distinct())
    )
    daily_aggs = materialize(_aggregate_targets_by_day(log))
    daily_aggs_by_unit = daily_aggs.withColumn(
        "unit",
        F.explode(F.array(*(F.substring("day", 1, length) for length in _TIME_UNITS))),
    )
    unit_results = (
        queries.filter("is_unit")
        .join(daily_aggs_by_unit, ["series_id", "unit"])
        .select(*query_keys, *_DAILY_AGGREGATES)
    )
    pattern_results = (
        _match_targets_by_prefix(
            queries.filter("NOT is_unit"), daily_aggs_by_unit, daily_aggs
        )
        .groupBy(*query_keys)
        .agg(*_daily_agg_exprs())
    )
    results = (
        unit_results.union(pattern_results)
        .groupBy(*query_keys)
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            F.min("first_target").alias("first_target"),
            F.max("last_target").alias("last_target"),
            F.expr("try_divide(sum(total), sum(n_filled)) AS mean_predicted"),
        )
    )
    return (
        salted_join(forecast_requests, results, query_keys, "request_id", "left")
        .drop(*query_keys)
        .fillna(0, ["n_forecasts"])
    )


def _daily_agg_exprs() -> list[Column]:
    return [
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in _DAILY_AGGREGATES.items()
    ]


def _aggregate_targets_by_day(log: DataFrame) -> DataFrame:
    """Aggregate the latest forecasts per series and `day`, and collect them into the array `targets`."""
    return (
        get_latest_forecasts(log)
        .withColumn("text", time_text("target_ts"))
        .groupBy("series_id", F.expr(f"left(text, {_DAY}) AS day"))
        .agg(
            *_daily_agg_exprs(),
            F.expr("collect_list(struct(text, target_ts, predicted)) AS targets"),
        )
    )


def _with_prefix_unit(queries: DataFrame) -> DataFrame:
    """Add the finest time `unit` a prefix specifies before any wildcard, and whether it selects exactly that unit."""
    when_clauses = " ".join(
        f"WHEN length(head) >= {length} THEN left(head, {length})"
        for length in _TIME_UNITS
    )
    return queries.withColumn("pattern", like_pattern(F.col("prefix"))).selectExpr(
        "*",
        "regexp_extract(prefix, '^[^%_]*', 0) AS head",
        f"CASE {when_clauses} END AS unit",
        "pattern = unit || '%' AS is_unit",
    )


def _match_targets_by_prefix(
    queries: DataFrame, daily_aggs_by_unit: DataFrame, daily_aggs: DataFrame
) -> DataFrame:
    """Match each prefix against targets, pruning days by the literal part before any wildcard (`head`).

    A salted join to one row per time unit finds the candidate days. Matching then runs after a join on series and
    day, which distributes the queries for a hot series across its days.
    """
    day_lookup = daily_aggs_by_unit.groupBy("series_id", "unit").agg(
        F.collect_list("day").alias("days")
    )
    return (
        salted_join(queries, day_lookup, ["series_id", "unit"], "prefix")
        .withColumn(
            "day",
            F.expr(
                f"explode(filter(days, day -> startswith(day, left(head, {_DAY}))))"
            ),
        )
        .join(daily_aggs, ["series_id", "day"])
        .selectExpr("series_id", "prefix", "head", "pattern", "inline(targets)")
        .filter("startswith(text, head) AND (head = prefix OR text LIKE pattern)")
    )


def answer_periods(
    requests: DataFrame, observations: DataFrame, log: DataFrame
) -> DataFrame:
    """Compute the match count, MAE and RMSE per monitoring request. `start_date` and `end_date` compare as strings."""
    query_keys = ["series_id", "start_date", "end_date"]
    monitoring_requests = (
        requests.filter(F.col("endpoint") == MONITORING_ENDPOINT)
        .select("request_id", *query_keys)
        .dropna()
    )
    results = (
        _split_periods_into_units(
            monitoring_requests.select(*query_keys).distinct(),
            match_latest_forecasts(observations, log),
        )
        .groupBy(*query_keys)
        .agg(
            F.sum("n_points").alias("n_points"),
            round_gauge_value(F.expr("try_divide(sum(abs_sum), sum(n_errors))")).alias(
                "mae"
            ),
            round_gauge_value(
                F.expr("sqrt(try_divide(sum(square_sum), sum(n_errors)))")
            ).alias("rmse"),
        )
    )
    return (
        salted_join(monitoring_requests, results, query_keys, "request_id", "left")
        .drop(*query_keys)
        .fillna(0, ["n_points"])
    )


def _split_periods_into_units(periods: DataFrame, matches: DataFrame) -> DataFrame:
    """Decompose each period into error aggregates for whole months, then whole days, then timestamps at either end.

    A month or day is fully contained if its string sorts strictly between the bounds truncated to its length. If it
    equals a truncated bound, it contains a period boundary and its child units are checked instead.
    """
    levels = list(pairwise((_ALL, _MONTH, _DAY, TIMESTAMP_STRING_LENGTH)))
    hierarchy_structs = ", ".join(
        f"struct(left(text, {parent_len}) AS parent, left(text, {unit_len}) AS unit)"
        for parent_len, unit_len in levels
    )
    unit_aggs = (
        matches.withColumn("text", time_text("ts"))
        .selectExpr("series_id", "error", f"inline(array({hierarchy_structs}))")
        .groupBy("series_id", "parent", "unit")
        .agg(
            F.count("*").alias("n_points"),
            F.count("error").alias("n_errors"),
            F.expr("sum(abs(error)) AS abs_sum"),
            F.expr("sum(error * error) AS square_sum"),
        )
    )
    truncated_bounds = ", ".join(
        f"left({bound}, {parent_len})"
        for parent_len, _ in levels
        for bound in ("start_date", "end_date")
    )
    is_contained = f"""
        IF(length(unit) = {TIMESTAMP_STRING_LENGTH},
           unit BETWEEN start_date AND end_date,
           unit > left(start_date, length(unit)) AND unit < left(end_date, length(unit)))
    """
    # All periods of a series join to the same few month and day rows, so salt those levels to reduce skew.
    n_salts_expr = f"IF(length(parent) < {_DAY}, {SALTS}, 1)"
    return (
        periods.selectExpr(
            "*", f"explode(array_distinct(array({truncated_bounds}))) AS parent"
        )
        .selectExpr("*", f"pmod(hash(start_date, end_date), {n_salts_expr}) AS salt")
        .join(
            unit_aggs.selectExpr(
                "*", f"explode(sequence(0, {n_salts_expr} - 1)) AS salt"
            ),
            ["series_id", "parent", "salt"],
        )
        .filter(is_contained)
    )

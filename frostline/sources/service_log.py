"""Parse the raw API log, which mixes request lines with other messages, stack traces and truncated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.parsing import evaluated_once

_REQUEST_LINE_PATTERN = (
    r"(?s)\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} \| [A-Z]+ * \| [^ ]+ \| "
    r"\[([A-Z]+\] .+? \| status=\d{3} \| latency=\d+\.\d\dms \| model=[^ ]+)\z"
)


def _with_message(log_df: DataFrame) -> DataFrame:
    """Add `ts` and `message` (the text from the HTTP method onward). Non-request lines get a null `ts`."""
    return log_df.withColumn(
        "message", evaluated_once(F.regexp_extract("line", _REQUEST_LINE_PATTERN, 1))
    ).withColumn(
        "ts",
        F.expr(
            "IF(message != '', try_cast(replace(left(line, 23), ',', '.') AS timestamp_ntz), NULL)"
        ),
    )


def parse_requests(log_df: DataFrame) -> DataFrame:
    """Parse each complete request line into a typed record.

    The endpoint can contain arbitrary text, including text resembling later fields, so those are parsed from the right.
    """
    prefix_sql = "left(message, length(message) - length(' | status=' || ending))"
    return (
        _with_message(log_df)
        .filter("ts IS NOT NULL")
        .selectExpr(
            "*",
            "substring_index(message, ']', 1) AS method",
            "substring_index(message, ' | status=', -1) AS ending",
        )
        .selectExpr(
            "line_id",
            "instance_id",
            "ts",
            "substring_index(substring(line, 27), ' ', 1) AS level",
            "method",
            f"substring({prefix_sql}, length(method || '] ') + 1) AS endpoint",
            "CAST(left(ending, 3) AS int) AS status",
            "CAST(substring_index(substring_index(ending, 'ms', 1), '=', -1) AS double) AS latency_ms",
            "substring_index(ending, ' | model=', -1) AS model_id",
        )
    )


def get_unparsed_lines(log_df: DataFrame) -> DataFrame:
    """Return the log lines that `parse_requests` filters out."""
    return _with_message(log_df).filter("ts IS NULL").select(*log_df.columns)

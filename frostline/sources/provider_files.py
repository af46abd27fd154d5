"""Provider CSV exports and JSON responses. They have no series ID, so they are matched to sites by coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.sources.feed_json import parse_downloads

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_REJECTION_REASON = """
    CASE
        WHEN kind NOT IN ('csv', 'json') THEN 'neither CSV nor JSON'
        WHEN kind = 'json' AND fetch_id IS NULL THEN 'no download number in the name'
        WHEN kind = 'json' AND reason IS NOT NULL THEN reason
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no coordinates'
        WHEN series_id IS NULL THEN 'no site at these coordinates'
    END
"""


def match_files_to_sites(files_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Join files to sites on coordinates and return each file's `kind`, `series_id` and rejection `reason`, if any.

    CSV exports store their coordinates in the first two fields of line 2 and retain their `content`. JSON
    responses store them as top-level numbers and are parsed into `hours`, with `fetch_id` taken from the last
    number in the file name. If several sites share the same coordinates, the lowest `series_id` is used.
    """
    second_line_fields = (
        r"split(regexp_extract(content, r'\A[^\n]*\n([^\n]*)', 1), ',')"
    )
    csv_coordinates_sql = ", ".join(
        f"try_cast(get({second_line_fields}, {i}) AS double) AS {column}"
        for i, column in enumerate(_COORDINATE_COLUMNS)
    )
    classified_df = files_df.selectExpr(
        "path",
        "lower(substring_index(file, '.', -1)) AS kind",
        r"try_cast(regexp_extract(file, r'(\A-\d+|\d+)\D*\z', 1) AS bigint) AS fetch_id",
        "IF(kind = 'csv', content, NULL) AS content",
        "IF(kind = 'json', content, NULL) AS body",
        "200 AS http_status",
        f"IF(kind = 'csv', struct({csv_coordinates_sql}), from_json(body, 'latitude double, longitude double')) AS place",
    )
    site_lookup_df = sites_df.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("series_id").alias("series_id")
    )
    joined_df = (
        parse_downloads(classified_df)
        .select("*", "place.*")
        .join(site_lookup_df, _COORDINATE_COLUMNS, "left")
    )
    return joined_df.selectExpr(
        "path",
        "kind",
        "series_id",
        "fetch_id",
        "content",
        "hours",
        f"{_REJECTION_REASON} AS reason",
    )

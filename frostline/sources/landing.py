"""Landing directories: write DataFrame rows as whole text files and stream newly arrived files."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.sources.files import HadoopPath


def sanitize_file_name(name: Column | str) -> Column:
    """Replace characters that are unsafe in file names with dashes and keep the last 50 characters."""
    return F.right(F.regexp_replace(name, r"[^\p{L}\p{N}._-]", "-"), F.lit(50))


def write_text_files(files_df: DataFrame, directory: str) -> None:
    """Write each row's `content` verbatim to the file `name` in `directory`, skipping existing files.

    Spark's built-in writers would append a line ending, so tasks write the files directly. Each file is written
    to a hidden temporary path and then renamed, so a failed task never exposes a partial file to readers.
    """
    landing_dir = HadoopPath(files_df.sparkSession, directory)
    landing_dir.make_folder()
    landing_uri = quote(landing_dir.absolute(), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(landing_uri)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"], strict=True
            ):
                if fs.get_file_info(f"{root}/{name}").is_file:
                    continue
                temp_path = f"{root}/_{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files_df.select("name", "content").mapInArrow(
        write_partition, "name string"
    ).write.format("noop").mode("append").save()


def stream_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively stream the name, path and full content of each file in `directory`. Empty files yield no rows."""
    files_df = spark.readStream.schema("content string").text(
        directory, wholetext=True, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "_metadata.file_name AS file", "_metadata.file_path AS path", "content"
    )

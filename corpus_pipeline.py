"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.jaccard_join import drop_near_duplicates
from frostline.llm.line_dedup import drop_repeated_lines
from frostline.llm.packing import pack_pieces, tokenize_pieces
from frostline.llm.quality_classifier import (
    fit_quality_classifier,
    filter_by_quality_score,
)
from frostline.llm.quality_rules import filter_by_quality_rules
from frostline.llm.queries import (
    WORD_TOKENIZER,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from frostline.llm.scratch import save_table, scratch_tables


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the labels in `sf_dir` and drop likely low-quality documents. Without labels, keep all."""
    return filter_by_quality_score(
        docs, fit_quality_classifier(docs, read_labels(spark, sf_dir))
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and outliers within each language and source."""
    return filter_by_quality_rules(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and update `n_chars`. A document may end up empty."""
    return drop_repeated_lines(docs, with_counts=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, using 5-word shingles and a Jaccard threshold of 0.8.

    Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and return each piece with its token ids and sequence position. Empty text yields one EOS token."""
    pieces = tokenize_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each stage's output is written to shared storage and read back."""
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as save:
        for _, stage in STAGES[:-1]:
            docs = save(stage(spark, docs, sf_dir))
        return save_table(STAGES[-1][1](spark, docs, sf_dir))

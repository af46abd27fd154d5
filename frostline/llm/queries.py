"""Named queries for the corpus operators. Each takes a session and a data directory, and processes all `documents`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.exact_dedup import mark_exact_duplicates
from frostline.llm.frames import text_or_empty
from frostline.llm.jaccard_join import JoinSettings, find_near_duplicate_groups
from frostline.llm.language_id import fit_language_network, identify_languages
from frostline.llm.line_dedup import drop_repeated_lines
from frostline.llm.packing import pack_pieces, tokenize_pieces
from frostline.llm.pitman_yor import fit_pitman_yor, score_documents
from frostline.llm.quality_classifier import fit_quality_classifier, score_quality
from frostline.llm.quality_rules import evaluate_quality_rules
from frostline.llm.segmentation import encode_n_best
from frostline.llm.sharding import assign_shards, rendezvous_shard
from frostline.session import ensure_min_partitions
from frostline.sources.dataset import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
RECORD_HEADER_BYTES = 16


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` with enough partitions for Python operators to use all cores, even from one small file."""
    return ensure_min_partitions(scan_documents(spark, data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which assigns a `quality` of 0 or 1 to a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def held_out(n_folds: int) -> Column:
    """Flag the rows in the one fold of `n_folds` that is held out from training. A null `doc_id` is never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot, record size and checksum, plus its shard with `n_shards + 1` shards."""
    records = scan_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, [1.0] * n_shards, tie_breakers=["text_crc32"])
    return sharded.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1.0] * (n_shards + 1))
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and which document of the group is kept."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def report_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped per document for occurring in three or more documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_documents(spark, data_dir)
    network = fit_language_network(docs.filter(~held_out(3)))
    return identify_languages(docs, network).select(
        "doc_id", held_out(3), "lang_pred", "score"
    )


def predict_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one third of the labels from training."""
    docs = read_documents(spark, data_dir)
    classifier = fit_quality_classifier(
        docs, read_labels(spark, data_dir).filter(~held_out(3))
    )
    return score_quality(docs, classifier).select(
        "doc_id", held_out(3), "score", "predicted"
    )


def report_quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules for its language and source."""
    return evaluate_quality_rules(scan_documents(spark, data_dir)).drop("row_hash")


def find_best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four most likely SentencePiece segmentations, and whether they decode back to its text."""
    return encode_n_best(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir),
    )


def compute_document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a Pitman-Yor model trained with one fifth held out."""
    docs = read_documents(spark, data_dir)
    scores = score_documents(docs, fit_pitman_yor(docs.filter(~held_out(5))))
    return scores.select("doc_id", held_out(5), *scores.columns[1:])


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, linking texts with Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), JoinSettings(shingle_words=3, threshold=0.9)
    )

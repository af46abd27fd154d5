"""Test pipeline stages on synthetic cases and edge-case rows, and the full pipeline end to end."""

from pathlib import Path

import pytest

import corpus_pipeline
from frostline.llm.scratch import scratch_tables
from tests.brute_force import read_rows
from tests.building import collect_tuples
from tests.llm.corpus import documents, generate_text, words

STAGES = dict(corpus_pipeline.STAGES)


def test_stages_remove_short_documents_repeated_lines_and_near_duplicates(
    spark, small_data
):
    footer = "All rights reserved by nobody at all"
    original = generate_text(300, 1)
    rows = [
        (1, original),
        (2, f"{original} and a few more words"),
        (3, "too short"),
        *((doc_id, f"{generate_text(100, doc_id)}\n{footer}") for doc_id in (4, 5, 6)),
    ]
    docs_df = documents(spark, rows)
    for name in ("quality_rules", "line_dedup", "ngram_jaccard_join"):
        docs_df = STAGES[name](spark, docs_df, small_data)
    expected = [
        (1, original),
        (4, generate_text(100, 4)),
        (5, generate_text(100, 5)),
        rows[-1],
    ]
    assert collect_tuples(docs_df, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_data, awkward, nothing, name
):
    result_df = STAGES[name](spark, awkward, small_data)
    assert result_df.collect()
    assert result_df.dtypes == awkward.dtypes or name == "best_fit_packing"
    assert STAGES[name](spark, nothing, small_data).isEmpty()


def test_pipeline_packs_most_high_quality_documents_and_excludes_low_quality(
    spark, medium_data
):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, medium_data), "doc_id"
        )
    }
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_data, "documents")}
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    high_quality_ids = {
        doc_id
        for doc_id, quality in labels.items()
        if quality and len(words(texts[doc_id])) >= 50
    }
    assert len(high_quality_ids & packed_ids) > 0.8 * len(high_quality_ids)
    assert all(labels.get(doc_id, 1) for doc_id in packed_ids)


def test_scratch_tables_are_deleted_on_exit_and_preserve_spark_config(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark) as save:
        (file,) = (
            Path(uri.removeprefix("file:"))
            for uri in save(spark.range(3).coalesce(1)).inputFiles()
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists() and spark.conf.getAll == original_conf

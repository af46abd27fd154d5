"""Tests for exact deduplication, comparing the extendible hash index with a dict-based reference."""

import hashlib
import math
from collections import defaultdict
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm import exact_dedup
from frostline.llm.exact_dedup import (
    KEY_BITS,
    HashDirectory,
    IndexEntry,
    TextDedupIndex,
    depth_of,
    fill_buckets,
    mark_exact_duplicates,
)
from frostline.llm.queries import report_exact_duplicates
from frostline.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.building import Stopped, collect_tuples
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.llm.corpus import documents, generate_text, words

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(words(text))].append(
            (-len(text or ""), math.inf if doc_id is None else doc_id, doc_id)
        )
    return [
        (
            doc_id,
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    ]


def test_directory_doubles_only_when_the_deepest_bucket_splits():
    directory = HashDirectory()
    for bucket_id, slots in [
        (0b1, [1, 1]),
        (0b11, [1, 1, 2, 2]),
        (0b10, [2] * 4),
        (0b101, [2, 2, 3, 3, 2, 2, 2, 2]),
    ]:
        directory.split(bucket_id)
        assert directory.slots.tolist() == slots
    assert [
        directory.bucket_of(bits << (KEY_BITS - 3)) for bits in (0b001, 0b011, 0b111)
    ] == [0b100, 0b1011, 0b111]


@settings(deadline=None, derandomize=True, database=None)
@given(numbers=st.lists(st.integers(0, 127), max_size=80))
def test_buckets_split_on_overflow_and_chain_collisions(numbers):
    directory = HashDirectory()
    entries = (
        IndexEntry(number // 2 << (KEY_BITS - 6), bytes([number]), number, 1, 1)
        for number in numbers
    )
    buckets = fill_buckets(directory, entries, bucket_bytes=1000)
    assert all(bucket.size <= 1000 for bucket in buckets.values())
    assert all(
        directory.bucket_of(entry.key) == bucket_id
        for bucket_id, bucket in buckets.items()
        for entry in bucket
    )
    actual = sorted(
        (entry.text[0], entry.group_size)
        for bucket in buckets.values()
        for entry in bucket
    )
    assert actual == [
        (number, numbers.count(number)) for number in sorted(set(numbers))
    ]


def test_edge_cases_match_reference(awkward, awkward_rows):
    marked_df = mark_exact_duplicates(awkward)
    assert_rows(marked_df.select(RESULT_COLUMNS), reference_dedup(awkward_rows))
    assert marked_df.columns == [*awkward.columns, "text_sha256"]


def test_empty_input_returns_no_rows(nothing):
    assert mark_exact_duplicates(nothing).isEmpty()


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    rows = [(doc_id, f"text{' ' * (doc_id % 3)}{doc_id % 10}") for doc_id in range(50)]
    index = TextDedupIndex(spark, tmp_path, bucket_bytes=600, key=lambda text: 7)
    index.add(documents(spark, rows), 0)
    assert_rows(
        index.mark(documents(spark, rows)).select(RESULT_COLUMNS), reference_dedup(rows)
    )


def test_incremental_batches_recover_from_crash_and_rewrite_only_affected_buckets(
    spark, tmp_path
):
    def open_index():
        return TextDedupIndex(spark, tmp_path, bucket_bytes=4_000)

    rows = [
        (doc_id, generate_text(20, doc_id % 90) + " " * (doc_id % 4))
        for doc_id in range(200)
    ]
    open_index().add(documents(spark, rows[:10]), 0)
    with patch.object(exact_dedup, "save_table", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        open_index().add(documents(spark, rows[10:-1]), 2)
    for _ in range(2):
        open_index().add(documents(spark, rows[10:-1]), 2)
    buckets_before = open_index().buckets()
    assert max(map(depth_of, buckets_before)) > 3

    open_index().add(documents(spark, rows[-1:]), 3)
    assert len(open_index().buckets().items() - buckets_before.items()) == 1
    assert_rows(
        open_index().mark(documents(spark, rows)).select(RESULT_COLUMNS),
        reference_dedup(rows),
    )
    assert collect_tuples(
        open_index().mark(documents(spark, [(999, "new")])), "group_size", "kept"
    ) == [(None, True)]
    with pytest.raises(ValueError, match="too late"):
        open_index().add(documents(spark, rows), 1)


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        report_exact_duplicates(spark, medium_data),
        run_sql(EXACT_DUPLICATES_SQL, medium_data, ["documents"]),
    )

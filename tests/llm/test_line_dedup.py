"""Tests for line deduplication against a dict-based reference, and for the lifecycle of the index's sorted runs."""

from collections import defaultdict
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from frostline.llm import frames
from frostline.llm.line_dedup import (
    LineHashIndex,
    LineDedupRule,
    drop_repeated_lines,
    hash_lines,
)
from frostline.llm.queries import report_repeated_lines
from frostline.llm.queries_sql import REPEATED_LINES_SQL
from tests.building import Stopped, collect_tuples
from tests.comparing import assert_rows, assert_same_rows, run_sql
from tests.llm.corpus import documents, ascii_lower, get_physical_plan

FOOTER = "Exactly twenty chars"


def reference_strip_lines(rows, rule=LineDedupRule()):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    docs_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        exempt_mask = [
            len(normalize(line)) < rule.min_chars
            or len(docs_by_line[normalize(line)]) < rule.min_docs
            for line in lines
        ]
        kept_lines = [
            line
            for line, exempt in zip(lines, exempt_mask)
            if exempt or doc_id == max(docs_by_line[normalize(line)] - {None})
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def result(deduped_df):
    return deduped_df.select("doc_id", "text", "n_lines", "n_dropped")


@pytest.mark.parametrize(("batches", "broadcast_limit"), [(1, 1000), (4, 0)])
def test_dedup_rule_boundary_conditions(spark, monkeypatch, batches, broadcast_limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", broadcast_limit)
    short_line = "é" * 19
    rare_line = "only two documents hold this line"
    rows = [
        (
            1,
            f"{short_line}\n \t{FOOTER.upper()}\r\n{rare_line}\n{rare_line}\n{'É' * 20}\n{FOOTER}",
        ),
        (2, FOOTER),
        (3, f"{rare_line}\n{short_line}\n{'é' * 20}\n"),
        (4, f"{FOOTER}\n{short_line}\n{'é' * 20}\n{FOOTER}"),
    ]
    changed_rows = [
        (1, f"{short_line}\n{rare_line}\n{rare_line}\n{'É' * 20}", 6, 2),
        (2, "", 1, 1),
    ]
    expected = [*changed_rows, (*rows[2], 4, 0), (*rows[3], 4, 0)]
    assert_rows(
        result(drop_repeated_lines(documents(spark, rows), batches=batches)), expected
    )


def test_edge_cases_match_reference(awkward, awkward_rows):
    deduped_df = drop_repeated_lines(awkward)
    expected = list(reference_strip_lines(awkward_rows))
    assert any(n_dropped for *_, n_dropped in expected)
    assert_rows(result(deduped_df), expected)
    assert deduped_df.columns == [*awkward.columns, "n_dropped"]


def test_empty_input_returns_no_rows(nothing):
    assert drop_repeated_lines(nothing, batches=1).isEmpty()


def test_deduplicates_across_batches_and_compacts_runs(spark, tmp_path):
    def open_index():
        return LineHashIndex(
            spark, tmp_path, LineDedupRule(1, 2, first_wins=True), fanout=2, buckets=2
        )

    def process_batch(batch_id):
        return collect_tuples(
            open_index().process(
                documents(spark, [(batch_id, f"menu\n{batch_id}\n{batch_id - 1}")]),
                batch_id,
            ),
            "text",
        )

    assert process_batch(0) == [("menu\n0\n-1",)]
    with patch.object(LineHashIndex, "_compact", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        process_batch(1)
    assert [process_batch(batch_id) for batch_id in (1, 2)] == [[("1",)], [("2",)]]
    assert [run[:3] for run in open_index().runs()] == [(0, 1, 1), (2, 2, 0)]
    assert len(pq.read_table(tmp_path / open_index().runs()[-1].name)) == 2

    process_batch(3)
    (run,) = open_index().runs()
    hashes_per_file = [
        pq.read_table(file)["line_hash"].to_pylist()
        for file in (tmp_path / run.name).glob("*.parquet")
    ]
    assert (run.level, len(hashes_per_file), sum(map(len, hashes_per_file))) == (
        2,
        2,
        6,
    )
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)


def test_only_the_new_batch_is_shuffled(spark, tmp_path):
    index = LineHashIndex(spark, tmp_path, fanout=3, buckets=4)
    plans = []
    original_write = LineHashIndex._write

    def spy_write(self, entries_df, run):
        plans.append(get_physical_plan(entries_df))
        return original_write(self, entries_df, run)

    with patch.object(LineHashIndex, "_write", spy_write):
        for batch_id in range(3):
            index.add(hash_lines(documents(spark, [(batch_id, FOOTER)])), batch_id)
    *_, join_plan, compaction_plan = plans
    assert "SortMergeJoin" in join_plan and join_plan.count("Exchange") == plans[
        0
    ].count("Exchange")
    assert "Exchange" not in compaction_plan


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        report_repeated_lines(spark, medium_data),
        run_sql(REPEATED_LINES_SQL, medium_data, ["documents"]),
    )

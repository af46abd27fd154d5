"""Test n-best segmentation against exhaustive enumeration and verify lossless round trips."""

import heapq
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from frostline.llm.queries import (
    PIECE_TOKENIZER,
    find_best_segmentations,
    resolve_tokenizer_path,
)
from frostline.llm.segmentation import (
    SCORE_UNIT,
    PieceModel,
    decode_pieces,
    encode_n_best,
)
from tests.brute_force import read_rows
from tests.building import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(Path(model_file).read_bytes())


def reference_n_best(model, text, n_best):
    """Return the n-best `(score, packed ids)` pairs by dynamic programming over prefixes, without chunking."""
    text, best_paths = f" {text}" if text else "", [[(0, b"")]]
    for end in range(1, len(text) + 1):
        pieces = {
            start: model.pieces.get(text[start:end])
            for start in range(max(0, end - 20), end)
        }
        pieces[end - 1] = pieces[end - 1] or model.fallback(text[end - 1])
        paths = [
            (score + p[0], ids + p[1])
            for start, p in pieces.items()
            if p
            for score, ids in best_paths[start]
        ]
        best_paths.append(heapq.nlargest(n_best, paths))
    return [(score * SCORE_UNIT, ids) for score, ids in best_paths[-1]]


def n_best_of(model, text, n_best):
    return [(score, ids) for _, _, score, ids in model.encode(pa.array([text]), n_best)]


@pytest.mark.parametrize("text", ["", "a", "the cat", "é 日本🙂", "   in", "aaaaaa"])
def test_search_returns_each_segmentation_once_in_descending_score_order(model, text):
    actual = n_best_of(model, text, 10_000)
    expected = reference_n_best(model, text, 10_000)
    assert sorted(actual, reverse=True) == expected
    assert [score for score, _ in actual] == [score for score, _ in expected]


fragments = st.sampled_from(
    [*filter(None, EDGE_CASE_TEXTS), generate_text(15, 0), "the", " "]
) | st.text(max_size=4)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(text=st.lists(fragments, max_size=6).map("".join), n_best=st.integers(1, 7))
def test_chunk_pruning_preserves_n_best_scores(model, text, n_best):
    actual = n_best_of(model, text, n_best)
    assert [score for score, _ in actual] == [
        score for score, _ in reference_n_best(model, text, n_best)
    ]
    assert len(set(actual)) == len(actual)


def test_edge_case_texts_round_trip(awkward, awkward_rows, model_file):
    decoded = decode_pieces(encode_n_best(awkward, model_file, 3), model_file).collect()
    assert all(row.round_trip for row in decoded)
    assert {(row.doc_id, row.text) for row in decoded} == {
        (row[0], row[1] or "") for row in awkward_rows
    }
    assert sum(row.rank == 0 for row in decoded) == len(awkward_rows)
    assert {(row.rank, row.score, len(row.ids)) for row in decoded if not row.text} == {
        (0, 0.0, 0)
    }


def test_decoding_skips_control_pieces_and_replaces_invalid_utf8(spark, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    rows = [
        (1, [1, *processor.encode("Hi there"), None, 2]),
        (2, None),
        (3, []),
        (4, [processor.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id long, ids array<int>", rows), model_file
    )
    assert collect_tuples(decoded_df, "doc_id", "text") == [
        (1, "Hi there"),
        (2, None),
        (3, ""),
        (4, "�"),
    ]


def test_empty_input_returns_no_segmentations(nothing, model_file):
    assert encode_n_best(nothing, model_file).isEmpty()


def test_query_ids_decode_with_sentencepiece(spark, small_data, model_file):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_data, "documents")}
    rows = find_best_segmentations(spark, small_data).collect()
    processor = SentencePieceProcessor(model_file=model_file)
    assert {row.doc_id for row in rows} == set(texts)
    assert all(processor.decode(row.ids) == texts[row.doc_id] for row in rows)
    n_pieces = sum(len(row.ids) for row in rows if row.rank == 0)
    assert n_pieces <= 1.02 * sum(
        len(processor.encode(text)) for text in texts.values()
    )

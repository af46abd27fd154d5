"""Tests for tokenization against the `tokenizers` library, and for sequence packing against naive best-fit."""

import math
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from frostline.llm.packing import (
    pack_best_fit,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from frostline.llm.queries import WORD_TOKENIZER, pack_documents, resolve_tokenizer_path
from frostline.llm.tokenizing import TextEncoder
from tests.brute_force import read_rows
from tests.building import make_df, collect_tuples
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS


def reference_best_fit(lengths, capacity):
    free_space, offsets = [], []
    for length in lengths:
        remaining = min(
            (remaining for remaining in free_space if remaining >= length), default=None
        )
        if remaining is None:
            free_space.append(remaining := capacity)
        free_space[free_space.index(remaining)] -= length
        offsets.append(capacity - remaining)
    return len(free_space), offsets


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(
    scope="module", params=[(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def encoders(request):
    filename, by_word = request.param
    tokenizer_json = Path(resolve_tokenizer_path(filename)).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    assert encoder.by_word == by_word
    return encoder, Tokenizer.from_str(tokenizer_json)


fragments = st.sampled_from(
    [*filter(None, EDGE_CASE_TEXTS), *"aZé'sдЯ.,!#1 \ń", "'re"]
) | st.text(max_size=3)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=3
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(data=st.data(), capacity=st.sampled_from([1, 7, 16, 100]))
def test_segment_tree_finds_best_fit_bin(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=60))
    bins, offsets = zip(*pack_best_fit(lengths, capacity), strict=True)
    assert (len(set(bins)), list(offsets)) == reference_best_fit(lengths, capacity)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="cannot be packed"):
        list(pack_best_fit([length], 10))


def test_packs_longest_first_and_breaks_ties_by_id(spark):
    lengths = {1: 3, 2: 6, 3: 7, 4: 4, None: 3}
    pieces_df = make_df(
        spark,
        "doc_id long, piece int, length long, pool int",
        [(doc_id, 0, length, 9) for doc_id, length in lengths.items()],
    )
    packed_df = pack_pieces(pieces_df, capacity=10).select(
        "doc_id", "sequence_id", "offset", "pool"
    )
    assert_rows(
        packed_df,
        [(3, 0, 0, 9), (2, 1, 0, 9), (4, 1, 6, 9), (1, 0, 7, 9), (None, 2, 0, 9)],
    )


def test_edge_cases_are_split_packed_and_assembled_losslessly(awkward, awkward_rows):
    pieces_df = tokenize_pieces(
        awkward, resolve_tokenizer_path(WORD_TOKENIZER), capacity=256
    )
    packed_df = pack_pieces(pieces_df, capacity=256, pieces_per_pool=100)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        list(reference_pieces(awkward_rows, 256)),
    )
    assert_same_rows(
        packed_df,
        pack_pieces(pieces_df.repartition(5), capacity=256, pieces_per_pool=100),
    )

    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_gapless_sequences(packed_df, 256)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_empty_input_returns_no_rows(nothing):
    assert pack_pieces(
        tokenize_pieces(nothing, resolve_tokenizer_path(WORD_TOKENIZER))
    ).isEmpty()


def test_query_packing_overhead_is_within_one_percent(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 2048)
    ]
    packed_df = pack_documents(spark, medium_data)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed_df, 2048) <= 1.01 * math.ceil(
        sum(piece[3] for piece in expected) / 2048
    )

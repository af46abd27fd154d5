"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.llm import components, frames, jaccard_join
from frostline.llm.components import connected_components
from frostline.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from frostline.llm.overlap_search import (
    InvertedIndex,
    cluster_similar_sets,
    find_similar_sets,
    merge_skip,
)
from frostline.llm.queries import report_near_duplicates
from frostline.llm.scratch import save_table
from frostline.llm.text import lengths_to_offsets
from tests.brute_force import read_rows
from tests.building import make_df, collect_tuples
from tests.comparing import assert_rows
from tests.llm.corpus import documents, ascii_lower, generate_text, words

many_examples = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)
small_sets = st.lists(
    st.sets(st.integers(0, 11), min_size=1).map(sorted), min_size=1, max_size=25
)


def shingles(text, width):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    } - {()}


def reference_components(labelled_sets, threshold):
    component_ids = {label: label for label, _ in labelled_sets}
    for (a, x), (b, y) in combinations(labelled_sets, 2):
        if (
            min(len(x), len(y)) * threshold.denominator
            < max(len(x), len(y)) * threshold.numerator
        ):
            continue
        if (
            x
            and None not in (a, b)
            and Fraction(overlap := len(x & y), len(x) + len(y) - overlap) >= threshold
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                label: low if root == high else root
                for label, root in component_ids.items()
            }
    return component_ids


def reference_pairs(labelled_sets, threshold):
    scored = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(labelled_sets, 2)
    )
    return sorted(
        (min(a, b), max(a, b), float(similarity))
        for a, b, similarity in scored
        if similarity >= threshold
    )


def reference_groups(rows, join_settings):
    shingle_sets = [
        (row[0], shingles(row[1], join_settings.shingle_words)) for row in rows
    ]
    component_ids = reference_components(shingle_sets, join_settings.share)
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def pack_sets(sets):
    return np.concatenate(sets), lengths_to_offsets(
        np.array([len(members) for members in sets])
    )


def apply_random_edits(text, n_edits, rng):
    tokens = words(text)
    for _ in range(n_edits):
        start = rng.randrange(len(tokens))
        tokens[start : start + rng.randint(0, 1)] = rng.choices(
            ["ka", "lo", "mi"], k=rng.randint(0, 1)
        )
    return " ".join(tokens)


@many_examples
@given(
    lists=small_sets,
    threshold=st.integers(1, 8),
    wanted=st.sets(st.integers(0, 11)).map(sorted),
)
def test_merge_skip_matches_brute_force_counts(lists, threshold, wanted):
    members, offsets = pack_sets(lists)
    counts = Counter(members.tolist())
    actual = merge_skip(
        members.tolist(), list(pairwise(offsets.tolist())), threshold, wanted
    )
    assert list(actual) == [
        (index, counts[value])
        for index, value in enumerate(wanted)
        if counts[value] >= threshold
    ]


@many_examples
@given(
    sets=small_sets,
    query=st.sets(st.integers(0, 11), min_size=1),
    overlap=st.integers(1, 8),
)
def test_divide_skip_finds_all_sets_meeting_overlap_threshold(sets, query, overlap):
    index = InvertedIndex(*pack_sets([*sets, sorted(query)]))
    actual = index.divide_skip(
        len(sets), np.arange(len(sets)), np.full(len(sets), overlap)
    )
    overlaps = [
        (set_id, len(query.intersection(members)))
        for set_id, members in enumerate(sets)
    ]
    assert list(actual) == [
        (set_id, n_shared) for set_id, n_shared in overlaps if n_shared >= overlap
    ]


@many_examples
@given(
    sets=small_sets,
    threshold=st.sampled_from(
        [Fraction(1, 2), Fraction(2, 3), Fraction(4, 5), Fraction(1)]
    ),
)
def test_block_search_lists_each_similar_pair_once(sets, threshold):
    actual = [
        (min(a, b), max(a, b), similarity)
        for a, b, similarity in find_similar_sets(*pack_sets(sets), threshold)
    ]
    assert sorted(actual) == reference_pairs(list(enumerate(map(set, sets))), threshold)


@many_examples
@given(
    sets=small_sets,
    threshold=st.sampled_from(
        [Fraction(1, 2), Fraction(2, 3), Fraction(4, 5), Fraction(1)]
    ),
)
def test_block_search_components_match_brute_force(sets, threshold):
    actual = cluster_similar_sets(*pack_sets(sets), np.arange(len(sets)), threshold)
    assert dict(enumerate(actual)) == reference_components(
        list(enumerate(map(set, sets))), threshold
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_chain_and_star_components_are_labelled_with_min_id(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(components, "BROADCAST_LIMIT", broadcast_limit)
    chain = random.Random(0).sample(range(-5, 60), 65)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 150)), (300, 300)]
    expected = [(node, -5) for node in range(-4, 60)] + [
        (node, 100) for node in (*range(101, 150), 200)
    ]
    assert_rows(
        connected_components(make_df(spark, "a long, b long", edges), save_table),
        expected,
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows), JoinSettings(1, 0.9))
    assert_rows(groups_df, [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)])


@pytest.mark.parametrize(
    ("join", "limit"),
    [(JoinSettings(3, 0.9, 9_000), 10**6), (JoinSettings(5, 0.8, 9_000), 0)],
)
def test_splitting_oversized_blocks_preserves_groups(spark, monkeypatch, join, limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", limit)
    rng = random.Random(1)
    texts = [generate_text(90, seed) for seed in range(2)]
    while len(texts) < 350:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 4), rng))
    texts += [
        f"{generate_text(rng.randint(0, 12), seed)} {generate_text(40, 99)}"
        for seed in range(60)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))
    expected = reference_groups(rows, join)
    assert 40 < len({component_id for *_, component_id in expected}) < 300
    assert_rows(find_near_duplicate_groups(documents(spark, rows), join), expected)


def test_large_near_duplicate_group_is_searched_in_small_blocks(spark, monkeypatch):
    block_sizes = []
    original_search = jaccard_join._search

    def spy_search(assignments_df, *args):
        block_sizes.extend(
            size for _, size in assignments_df.groupBy("meeting").count().collect()
        )
        return original_search(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_search", spy_search)
    docs_df = (
        spark.range(3000)
        .select("id", F.concat_ws(" ", F.lit(generate_text(60, 0)), "id"))
        .toDF("doc_id", "text")
    )
    groups_df = find_near_duplicate_groups(
        docs_df, JoinSettings(block_shingles=100_000)
    )
    assert collect_tuples(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert max(block_sizes) < 100 and sum(block_sizes) <= 2 * 3000


@pytest.mark.parametrize("limit", [0, 10**6])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT", limit)
    rng = random.Random(2)
    texts = [generate_text(90, seed) for seed in range(2)]
    join_settings = JoinSettings(3, 0.8, 20_000)
    while len(texts) < 150:
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 3), rng))
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))
    shingle_sets = {
        doc_id: frozenset(shingles(text, join_settings.shingle_words))
        for doc_id, text in rows
    }
    canonical_ids = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }
    expected = reference_pairs(
        [(doc_id, shingle_set) for shingle_set, doc_id in canonical_ids.items()],
        join_settings.share,
    )
    assert len(canonical_ids) < len(rows) < len(expected)

    pairs_df, members_df = find_similar_pairs(documents(spark, rows), join_settings)
    assert_rows(pairs_df, expected)
    assert_rows(
        members_df,
        [
            (doc_id, canonical_ids[shingle_set])
            for doc_id, shingle_set in shingle_sets.items()
        ],
    )


def test_similar_pairs_handle_edge_cases(spark):
    text = "a b c d e f g h i j"
    other_text = "k l m n o"
    rows = [
        (1, text),
        (2, text),
        (2, text),
        (3, f"{text} x"),
        (3, other_text),
        (4, None),
        (5, ""),
        (None, text),
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows, clashing=True), JoinSettings(1, 0.9)
    )
    assert_rows(pairs_df, [(1, 3, 10 / 11)])
    assert_rows(
        members_df,
        [(1, 1), (2, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 5), (None, None)],
    )


def test_edge_cases_match_reference(awkward, awkward_rows):
    expected = reference_groups(awkward_rows, JoinSettings())
    assert_rows(find_near_duplicate_groups(awkward), expected)
    deduped_df = drop_near_duplicates(awkward)
    assert deduped_df.columns == awkward.columns
    assert_rows(
        deduped_df.select("doc_id"),
        list(
            {
                (doc_id,)
                for doc_id, _, component_id in expected
                if doc_id == component_id
            }
        ),
    )


def test_empty_input_returns_no_groups_or_pairs(nothing):
    assert find_near_duplicate_groups(nothing).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(nothing))


def test_query_matches_brute_force(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    assert_rows(
        report_near_duplicates(spark, medium_data),
        reference_groups(rows, JoinSettings(3, 0.9)),
    )

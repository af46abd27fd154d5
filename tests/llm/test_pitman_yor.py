"""Test the table-count sampler against exact enumeration and the language model against reference formulas."""

import math
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm import pitman_yor
from frostline.llm.pitman_yor import (
    PitmanYorSettings,
    fit_pitman_yor,
    score_documents,
    hash_tokens,
)
from frostline.llm.queries import compute_document_perplexity
from frostline.llm.seating import sample_table_counts, log_stirling
from tests.brute_force import read_rows
from tests.building import collect_tuples
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpus import documents, ascii_lower, generate_text, words

FAST_SETTINGS = PitmanYorSettings(burn_in=0, samples=2)
COUNT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def tokenize(text):
    return [*words(ascii_lower(text)), None]


def reference_base_scores(rows, training_rows):
    counts = Counter(token for _, text, *_ in training_rows for token in tokenize(text))
    total = counts.total()
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def enumerate_seatings(customers):
    """Return the table sizes for every Chinese restaurant process seating of labeled customers."""
    if customers == 0:
        return [[]]
    previous = enumerate_seatings(customers - 1)
    extended = (
        [*sizes[:k], sizes[k] + 1, *sizes[k + 1 :]]
        for sizes in previous
        for k in range(len(sizes))
    )
    return [*extended, *([*sizes, 1] for sizes in previous)]


def draws(customers, weight, discount):
    return sample_table_counts(
        np.full(40_000, customers),
        np.full(40_000, weight),
        discount,
        np.random.default_rng(0),
    )


@pytest.mark.parametrize(
    ("customers", "weight", "discount"), [(1, 3.0, 0.5), (2, 0.1, 0.85), (7, 2.0, 0.3)]
)
def test_sampled_table_counts_match_enumerated_distribution(
    customers, weight, discount
):
    weights = np.zeros(customers + 1)
    for sizes in enumerate_seatings(customers):
        weights[len(sizes)] += math.prod(
            weight * math.prod(k - discount for k in range(1, size)) for size in sizes
        )
    histogram = np.bincount(draws(customers, weight, discount), minlength=customers + 1)
    np.testing.assert_allclose(
        histogram / histogram.sum(), weights / weights.sum(), atol=0.01
    )


@pytest.mark.parametrize("discount", [0.5, 0.85])
@pytest.mark.parametrize("weight", [0.01, 3.0, 60.0, 400.0, 50_000.0])
def test_sampler_approximates_exact_distribution_for_large_counts(weight, discount):
    tables = np.arange(401)
    samples = draws(400, weight, discount)
    log_weights = log_stirling(discount, 400)[400] + tables * math.log(weight)
    mean = np.average(tables, weights=np.exp(log_weights - log_weights.max()))
    std = math.sqrt(
        np.average(
            (tables - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
        )
    )
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(std, rel=0.15)


@settings(deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text("aAaaaaaaaÉé\x00 \n\x1c", max_size=40), min_size=1, max_size=8
    )
)
def test_tokens_map_one_to_one_to_hashes(texts):
    hashes, counts = hash_tokens(pa.array(["skipped", *texts])[1:])
    tokens = [token for text in texts for token in tokenize(text)]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(hashes, tokens, strict=True)))
        == len(set(hashes))
        == len(set(tokens))
    )


def test_deterministic_seating_matches_hand_computed_probabilities(spark):
    model_settings = PitmanYorSettings(0.5, 1.0, 0.5, 1.0, burn_in=0, samples=1)
    p_seen = (0.5 + 2.5 / 4) / 4
    p_unseen = 2.5 / 4 / 4
    p_bigram = (0.5 + 1.5 * p_seen) / 2
    backoff = 1.5 / 2
    model = fit_pitman_yor(documents(spark, [(1, "a b")]), model_settings)
    scores_df = score_documents(
        documents(spark, [(1, "A b"), (2, "b c"), (3, None)]), model
    )
    expected = [
        (1, 3, p_bigram**3),
        (2, 3, backoff * p_seen * backoff * p_unseen * p_seen),
        (3, 1, backoff * p_seen),
    ]
    rows = [(doc_id, math.log10(p), p ** (-1 / n)) for doc_id, n, p in expected]
    assert_rows(scores_df.select("doc_id", "score", "perplexity"), rows, 1e-6)


def test_probabilities_of_all_texts_sum_to_one(spark):
    training_texts = ["a a a a", "a a", "a", "", "a a a"] * 60
    model = fit_pitman_yor(
        documents(spark, list(enumerate(training_texts))), FAST_SETTINGS
    )
    texts = ["", "a", "a a", "new", "new new", "new a", "a new"]
    scores = collect_tuples(
        score_documents(documents(spark, list(enumerate(texts))), model),
        "doc_id",
        "score",
    )
    p = {texts[doc_id]: 10**score for doc_id, score in scores}
    # Prepending a word scales the probability by a factor that depends only on that word and the original first word.
    factors = np.array(
        [
            [p[f"{first} {second}"] / p[second] for second in ("a", "new")]
            for first in ("a", "new")
        ]
    )
    assert p[""] + np.linalg.solve(
        np.eye(2) - factors, [p["a"], p["new"]]
    ).sum() == pytest.approx(1, abs=1e-5)
    assert len(set(model.parent_customers)) > 1


def test_edge_case_scores_are_independent_of_partitioning_and_pass_count(
    awkward, awkward_rows, monkeypatch
):
    scores_df = score_documents(awkward, fit_pitman_yor(awkward, FAST_SETTINGS))
    assert_rows(
        scores_df.select(COUNT_COLUMNS),
        list(reference_base_scores(awkward_rows, awkward_rows)),
    )
    assert all(-math.inf < score < 0 for (score,) in collect_tuples(scores_df, "score"))

    single_partition_model = fit_pitman_yor(awkward.coalesce(1), FAST_SETTINGS)
    monkeypatch.setattr(pitman_yor, "_TEXT_BYTES_PER_TASK", 100_000)
    assert_same_rows(
        score_documents(awkward, single_partition_model, passes=3), scores_df
    )


def test_sweeps_batch_multiple_ranges_per_task_without_changing_samples(
    spark, monkeypatch
):
    # These texts are synthetic test data.
    rows = [(doc_id, generate_text(200, doc_id % 7)) for doc_id in range(10)]
    docs_df = documents(spark, rows)
    model_settings = PitmanYorSettings(burn_in=0, samples=1)
    monkeypatch.setattr(pitman_yor, "_MIN_RANGES", 1)
    monkeypatch.setattr(
        pitman_yor,
        "_TEXT_BYTES_PER_TASK",
        sum(len(text.encode()) for _, text in rows) // 6 + 1,
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with patch.object(
        pitman_yor, "deliver", side_effect=pitman_yor.deliver
    ) as deliver_spy:
        batched_model = fit_pitman_yor(docs_df, model_settings)
    assert [call.args[1] for call in deliver_spy.call_args_list] == [6, 2, 2, 2, 2, 2]

    monkeypatch.setattr(pitman_yor, "_RANGES_PER_LIGHT_TASK", 1)
    assert sorted(batched_model.parcels.collect()) == sorted(
        fit_pitman_yor(docs_df, model_settings).parcels.collect()
    )


def test_model_fitted_on_empty_input_scores_zero(spark, nothing):
    model = fit_pitman_yor(nothing, FAST_SETTINGS)
    assert score_documents(nothing, model).isEmpty()
    assert_rows(
        score_documents(documents(spark, [(1, generate_text(5, 0))]), model),
        [(1, 6, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_data, "documents")]
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores_df = compute_document_perplexity(spark, medium_data)
    assert_rows(
        scores_df.select(COUNT_COLUMNS),
        list(reference_base_scores(rows, training_rows)),
    )
    gain, n_docs = (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)", "count(*)")
        .first()
    )
    assert gain > 0.3 and n_docs == len(rows) - len(training_rows)

"""Test text statistics against a pure-Python reference and robust estimates against NumPy."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.llm.quality_rules import (
    FEATURES,
    STATISTICS,
    RuleSettings,
    chi_square_quantile,
    filter_by_quality_rules,
    fit_min_covariance_determinant,
    evaluate_quality_rules,
    compute_text_statistics,
)
from frostline.llm.queries import read_labels, report_quality_rule_results
from tests.brute_force import read_rows
from tests.building import make_df, collect_tuples
from tests.comparing import assert_rows
from tests.llm.corpus import documents, get_physical_plan, generate_text, words


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_hand_computed_values(spark):
    text = "a b c #\n \na b c #\n \nA b c <é>"
    assert collect_tuples(compute_text_statistics(documents(spark, [(1, text)]))) == [
        (12, 14, 4, 1, 8, 3)
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text("aab  \n\t*🙂", max_size=90), min_size=40, max_size=60))
def test_statistics_match_reference_without_shuffles_or_udfs(spark, texts):
    stats_df = compute_text_statistics(
        documents(spark, list(enumerate(texts))), doc_id=F.col("doc_id")
    ).drop("n_lines")
    assert_rows(
        stats_df,
        [(doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)],
    )
    assert not any(
        node in get_physical_plan(stats_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_chi_square_quantiles_match_published_values():
    assert [chi_square_quantile(p) for p in (0.5, 0.975)] == pytest.approx(
        [3.357, 11.143], abs=1e-3
    )


def test_mcd_estimate_is_robust_to_20_percent_outliers_and_is_a_fixed_point(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(2, 1000, 4)) @ np.triu(np.ones((4, 4)))
        + np.array([0, 50])[:, None, None]
    )
    points[:, :200] += [9, -9, 9, -9]
    rows = [(group, *point) for group in range(2) for point in points[group].tolist()]
    points_df = make_df(
        spark, "group long, x0 double, x1 double, x2 double, x3 double", rows
    )

    for estimate in fit_min_covariance_determinant(points_df, RuleSettings()).collect():
        mean = np.array([estimate[f"m{i}"] for i in range(4)])
        second_moments = np.array(
            [[estimate[f"m{max(i, j)}{min(i, j)}"] for j in range(4)] for i in range(4)]
        )
        covariance = second_moments - np.outer(mean, mean)
        deviations = points[estimate.group] - mean
        precision = np.linalg.inv(
            covariance + np.diag(np.square(list(FEATURES.values())))
        )
        support_indices = np.argsort((deviations @ precision * deviations).sum(axis=1))[
            :750
        ]
        assert support_indices.min() >= 200
        np.testing.assert_allclose(
            deviations[support_indices].mean(axis=0), 0, atol=0.02
        )
        np.testing.assert_allclose(
            covariance, np.cov(deviations[support_indices].T, ddof=0), atol=0.05
        )


def test_outliers_are_detected_per_group(spark):
    def generate_markup(seed):
        return generate_text(100, seed).replace(" ", "> <")

    web = [
        (n, generate_markup(n) if n < 6 else generate_text(100, n), "en", None)
        for n in range(40)
    ]
    code = [
        (n, generate_text(100, n) if n < 103 else generate_markup(n), None, "en")
        for n in range(100, 130)
    ]
    small_group = [
        (200, generate_markup(200), "en", "few"),
        (201, generate_text(100, 201), "en", "few"),
    ]
    duplicate_ids = [
        (doc_id, text, "en", None)
        for doc_id in (None, 300)
        for text in (generate_text(100, 300), generate_markup(300))
    ]
    docs_df = documents(
        spark, [*web, *code, *small_group, *duplicate_ids], clashing=True
    )
    filtered_df = filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "lang", "source"),
        [*web[6:], *code[3:], *small_group, *duplicate_ids[::2]],
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words, n_repeated=0):
        return " ".join(map(str, [*range(n_words - n_repeated), *range(n_repeated)]))

    texts = [make_text(49), make_text(50), make_text(100, 25), make_text(99, 25)]
    result_df = evaluate_quality_rules(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(
        result_df,
        [(0, True, False), (1, False, True), (2, False, True), (3, True, False)],
    )


def test_rules_handle_edge_case_documents(awkward, awkward_rows):
    expected = [
        (row[0], *reference_statistics(row[1]), len(words(row[1])) >= 50)
        for row in awkward_rows
    ]
    assert_rows(
        evaluate_quality_rules(awkward).select("doc_id", *STATISTICS, "kept"), expected
    )


def test_empty_input_returns_no_rule_results(nothing):
    assert evaluate_quality_rules(nothing).isEmpty()


def test_query_matches_reference_statistics_and_quality_labels(spark, medium_data):
    result_df = report_quality_rule_results(spark, medium_data)
    expected = [
        (row["doc_id"], *reference_statistics(row["text"]))
        for row in read_rows(medium_data, "documents")
    ]
    assert_rows(result_df.select("doc_id", *STATISTICS), expected)
    labeled_df = result_df.filter("NOT base_failed").join(
        read_labels(spark, medium_data), "doc_id"
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.35

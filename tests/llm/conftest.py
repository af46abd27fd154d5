"""Fixtures for the corpus operators. All texts here are synthetic."""

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="session")
def awkward_rows():
    """Edge-case documents: nulls in every column, unusual and very long texts, ties, and duplicate rows and IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(60_000, seed=1),
        "x" * 30_000,
        *(generate_text(80, seed) for seed in range(2, 8)),
    ]
    rows = [
        (index - 3, text, random.Random(index).choice(["en", None]), "web")
        for index, text in enumerate(texts)
    ]
    duplicate_row = (500, generate_text(70, seed=8), "en", None)
    shared_text = generate_text(90, seed=2)
    same_id_rows = [
        (501, shared_text, None, None),
        (501, generate_text(60, seed=9), "en", "web"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, shared_text, "en", "web"),
    ]


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows):
    """`awkward_rows` in several partitions, with extra columns that collide with the operators' column names."""
    return documents(spark, awkward_rows, clashing=True).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    """An empty documents DataFrame."""
    return documents(spark, [])

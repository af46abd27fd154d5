"""Tests for sorting and factorizing hash keys, using NumPy as the reference."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from frostline.llm.hashed_keys import factorize_keys, sort_with_indices

# Sample both ends of the range to get duplicates and keys that differ only in the low bits used to pack indices.
KEYS = st.lists(
    st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1),
    max_size=70,
)


@settings(deadline=None, derandomize=True, database=None)
@given(keys=KEYS)
@example(keys=[])
@example(keys=[3, 1, 2, 1])
def test_sort_and_factorize_match_numpy(keys):
    keys = np.array(keys, np.uint64)
    np.testing.assert_equal(
        sort_with_indices(keys), (np.sort(keys), np.argsort(keys, kind="stable"))
    )
    np.testing.assert_equal(factorize_keys(keys), np.unique(keys, return_inverse=True))

from collections import Counter
from dataclasses import astuple

import numpy as np
import regex
from hypothesis import given
from hypothesis import strategies as st

from fieldops.llm.arrays import SparseRows, Words
from tests.llm.support import run_with_window_size, measure_peak_bytes, generate_prose

WORD = regex.compile(
    r"(?V1)\p{Han}|[[\p{L}\p{M}\p{N}]--\p{Han}]+|[^\s\p{L}\p{M}\p{N}]+"
)


@given(st.lists(st.text("abA1 \n.!éकि漢🙂", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(texts, symbols=True)
    expected = [WORD.findall(text) for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes))


@given(
    st.lists(st.text("abA1 \n.!éकि漢🙂", max_size=30), max_size=6), st.integers(1, 20)
)
def test_tokenization_is_independent_of_window_size(texts, window_size):
    expected = Words.of(texts, symbols=True)
    actual = run_with_window_size(window_size, lambda: Words.of(texts, symbols=True))
    assert all(map(np.array_equal, astuple(actual), astuple(expected)))


def test_tokenizing_long_text_uses_bounded_memory():
    text = generate_prose("very long", 10_000) * 100
    assert measure_peak_bytes(lambda: Words.of([text], symbols=True)) < 16 * len(text)


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 7))), st.sampled_from([3, 31])
)
def test_sparse_counts_and_dot_product_match_dense(cells, column_bits):
    rows, columns = np.array(cells, np.int64).reshape(-1, 2).T
    weights = np.arange(8.0) - 3
    dense = np.zeros((5, 8))
    for cell, count in Counter(cells).items():
        dense[cell] = count
    sparse = SparseRows.counting(rows, columns, 5, column_bits)
    assert sparse.dot(weights).tolist() == (dense @ weights).tolist()
    halves = (
        SparseRows.counting(rows[n::2], columns[n::2], 5, column_bits) for n in (0, 1)
    )
    assert all(map(np.array_equal, astuple(SparseRows.plus(*halves)), astuple(sparse)))

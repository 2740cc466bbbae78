"""Word splitting and hashing against plain Python."""

import numpy as np
import pyarrow as pa
import pytest

from adplan.llm.words import lowest, ngrams, split_words, window_starts

TEXTS = ["ab cd ab", None, "", "cd\x0bé\x85x ab", "  lead and trail  ", "ab"]


def test_words_are_those_between_ascii_white_space():
    words = split_words(pa.array(TEXTS))
    found = [words.data[a:b].tobytes() for a, b in zip(words.start, words.end, strict=True)]
    want = [(t or "").encode().split() for t in TEXTS]
    assert found == [w for each in want for w in each]
    assert words.first.tolist() == [0, 3, 3, 3, 6, 9, 10]
    assert len(set(words.hashes.tolist())) == len(set(found))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7])
def test_ngrams_are_equal_only_for_equal_words(n):
    items = ("a b c a b c a b c d a b c d e a b " * 3).split()
    words = split_words(pa.array([" ".join(items)]))
    hashes = ngrams(words.hashes, n).tolist()
    grams = [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]
    assert len(hashes) == len(grams)
    assert len(set(zip(hashes, grams, strict=True))) == len(set(hashes)) == len(set(grams))


def test_windows_stay_within_their_text():
    assert window_starts(split_words(pa.array(["a b c", "d", "e f"])).first, 2).tolist() == [0, 1, 4]


@pytest.mark.parametrize("n", [1, 2, 5, 26])
def test_lowest_of_each_window(n):
    values = np.random.default_rng(n).integers(0, 1000, 60)
    assert lowest(values, n).tolist() == [values[i : i + n].min() for i in range(61 - n)]
    assert len(lowest(values[: n - 1], n)) == 0

"""Tests for batch word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slidetally.llm.words import Words, window_hashes
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1cé 😀", max_size=40), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_hashes_match_regex_tokenizer(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)]
    variants += ["a\x00" + "\x00" * n for n in range(20)]
    assert len(set(Words(pa.array([" ".join(variants)])).hashes())) == len(variants)


def test_window_hashes_match_only_for_equal_windows():
    tokens = np.random.default_rng(1).choice(list("abc"), 3000)
    hashes = window_hashes(Words(pa.array([" ".join(tokens)])).hashes(), 6).tolist()
    windows = [tuple(tokens[start : start + 6]) for start in range(len(tokens) - 5)]
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))

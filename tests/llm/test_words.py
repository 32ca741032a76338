"""Tests that word tokenisation and hashing agree with a regex-based reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import split_words
from txrisk.llm.words import Words

TEXTS = st.lists(
    st.none() | st.text("aaaab\0é大 \t\n\x0b\x1c ", max_size=60), max_size=5
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_splits_on_ascii_whitespace_and_only_equal_words_share_a_hash(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.joined().to_pylist() == [" ".join(doc_words) for doc_words in expected]
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_normalisation_lowercases_and_strips_punctuation():
    words = Words.normalised(pa.array(["¿QUÉ—“tal”, No.7?", None]))
    assert words.joined().to_pylist() == ["qué tal no 7", ""]

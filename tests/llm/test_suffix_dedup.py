"""Tests for exact substring deduplication using column-wise suffix sorting."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import documents, make_overlapping_texts
from txrisk.llm import suffix_dedup
from txrisk.llm.arrays import lengths_to_bounds
from txrisk.llm.column_bwt import SuffixCollection, window_classes


def make_collection(strings: list[bytes], window: int) -> SuffixCollection:
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    return SuffixCollection(data, lengths_to_bounds(lengths)[:-1], lengths, window)


@given(st.lists(st.text("ab\0", max_size=12).map(str.encode), min_size=1, max_size=6))
@settings(database=None, deadline=None)
def test_column_insertion_builds_bwt_and_lcp_arrays(strings):
    collection = make_collection(strings, window=5)
    arrays = np.zeros((2, len(strings)), np.uint8)
    for column in reversed(range(12)):
        arrays = collection.insert_column(column, arrays)
    suffixes = sorted(
        (string[start:], index, string[start - 1] + 1 if start else 0)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    lcp_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert arrays[0].tolist() == [bwt_symbol for _, _, bwt_symbol in suffixes]
    assert arrays[1].tolist() == [0, *(min(length, 5) for length in lcp_lengths)]


def test_window_classes_handles_all_byte_values_and_long_window_without_leaking_files(
    tmp_path,
):
    all_bytes = bytes(range(256)) + b"\xff" * 44
    (classes,) = window_classes(
        [make_collection([all_bytes + b"a", b"b" + all_bytes], 300)], tmp_path.as_uri()
    )
    assert classes[0] == classes[3] and len(set(classes)) == 3
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("window, crowd", [(100, 1000), (100, 3), (12, 3)])
def test_remove_repeated_bytes_matches_brute_force(
    spark, as_if_large, monkeypatch, window, crowd
):
    monkeypatch.setattr(suffix_dedup, "COLLECTION_FRAGMENTS", 40)
    monkeypatch.setattr(suffix_dedup, "FILE_FRAGMENTS", 100)
    texts = make_overlapping_texts(seed=crowd)
    deduplicated = suffix_dedup.remove_repeated_bytes(
        documents(spark, texts), window, crowd
    )
    assert_same_rows(deduplicated, brute_force.remove_repeated_bytes(texts, window))

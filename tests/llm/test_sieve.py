"""Tests that duplicate key detection returns exactly the entries whose key occurs more than once."""

from collections import Counter

import numpy as np

from tests.llm.samples import collect_by_id, documents, random_text
from txrisk.llm import sieve
from txrisk.llm.arrays import ranges
from txrisk.llm.corpus import select_texts
from txrisk.llm.words import Words


def test_finds_duplicate_keys_within_and_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BLOCK_ENTRIES", 50)
    texts = {
        n: f"common {random_text(20, n, vocabulary=2000)} common" for n in range(60)
    }

    def build_entries(batch):
        words = Words.between_spaces(batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)
        return sieve.Entries(
            words.hashes().view(np.int64), doc_ids, ranges(0, words.counts)
        )

    actual = collect_by_id(
        sieve.find_duplicate_key_marks(
            select_texts(documents(spark, texts)), build_entries, 1320
        ),
        "marks",
    )
    counts = Counter(" ".join(texts.values()).split())
    for doc_id, text in texts.items():
        expected = [
            position for position, word in enumerate(text.split()) if counts[word] > 1
        ]
        assert sorted(actual[doc_id]) == expected

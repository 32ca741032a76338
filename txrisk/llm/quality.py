"""Text quality classification using gradient-boosted trees over document-level features.

The features are independent of language and topic. They measure length, character distribution,
word shape and repetition.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.llm.arrays import (
    change_mask,
    group_bounds,
    list_column,
    sequence_ids,
    sequence_sums,
    window_hashes,
)
from txrisk.llm.boosting import BoostingParams, TreeEnsemble, fit_trees
from txrisk.llm.corpus import map_texts, select_texts
from txrisk.llm.labelled import training_sample
from txrisk.llm.words import Words, text_bytes

# Any byte not listed here is treated as a lower-case letter or part of a non-ASCII character.
CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r\v\f",
    "line_break": "\n",
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "symbol": "".join(sorted(set(string.punctuation) - set(".,;:!?"))),
}
_BYTE_TO_CLASS = np.zeros(256, np.intp)
for _kind, _characters in enumerate(CHARACTER_CLASSES.values(), start=1):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Train a classifier for `labels.quality` (1 is good) on at most `max_rows` labelled documents.

    Features are computed in Spark, so the texts are never collected to the driver. Null and
    conflicting labels are ignored. With no labels, the model predicts 0.5 for every text.
    """

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = _statistics_matrix(batch["text"])
        vectors = list_column(
            np.arange(len(features) + 1) * features.shape[1], features.ravel()
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "statistics": vectors,
        }

    sample = training_sample(select_texts(docs), labels, "quality", max_rows)
    schema = "doc_id long, label int, statistics array<double>"
    table = map_texts(sample, extract_features, schema).toArrow().sort_by("doc_id")
    features = np.array(list(table["statistics"].to_numpy()))
    return fit_trees(features, table["label"].to_numpy(), params)


def score_quality(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return `doc_id` and `score`, the probability that the text is of good quality.

    Scoring takes one pass with no shuffle. Empty texts are scored normally, with all features 0.
    Invalid rows are handled as described in `txrisk.llm`.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        scores = model.probabilities(_statistics_matrix(batch["text"]))
        return {"doc_id": batch["doc_id"], "score": scores}

    return map_texts(select_texts(docs), score_batch, "doc_id long, score double")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the model's features keyed by name, each with one value per text."""
    data, bounds = text_bytes(texts)
    words = Words.between_spaces(texts)
    text_ids = sequence_ids(words.bounds)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return sequence_sums(values, words.bounds) / n_words

    n_distinct, max_counts = _distinct_and_max_counts(hashes, text_ids, len(texts))
    in_same_text = text_ids[:-2] == text_ids[2:]
    trigrams = window_hashes(hashes, 3)[in_same_text]
    n_distinct_trigrams, _ = _distinct_and_max_counts(
        trigrams, text_ids[2:][in_same_text], len(texts)
    )
    return {
        "log_bytes": np.log1p(np.diff(bounds)),
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": mean_over_words(lengths),
        "short_words": mean_over_words(lengths <= 3),
        "long_words": mean_over_words(lengths >= 20),
        "distinct_words": n_distinct / n_words,
        "commonest_word": max_counts / n_words,
        "echoed_words": mean_over_words(~change_mask(hashes, text_ids)),
        "repeated_triples": (np.maximum(words.counts - 2, 0) - n_distinct_trigrams)
        / n_words,
        **_character_class_ratios("bytes", data, bounds),
        **_character_class_ratios(
            "word_starts", words.data[words.starts], words.bounds, "capital", "symbol"
        ),
    }


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _character_class_ratios(
    suffix: str, data: np.ndarray, bounds: np.ndarray, *classes: str
) -> dict:
    """Return the fraction of each sequence's bytes in each of `classes` (default: `CHARACTER_CLASSES`)."""
    n_texts = len(bounds) - 1
    n_classes = len(CHARACTER_CLASSES) + 1
    flat_indices = np.repeat(
        np.arange(n_texts) * n_classes, np.diff(bounds)
    ) + _BYTE_TO_CLASS.take(data)
    counts = np.bincount(flat_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    ratios = dict(zip(CHARACTER_CLASSES, counts.T[1:] / np.maximum(np.diff(bounds), 1)))
    return {f"{name}_{suffix}": ratios[name] for name in classes or CHARACTER_CLASSES}


def _distinct_and_max_counts(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct `hashes` and the count of its most frequent hash."""
    keys = np.sort(text_ids << 40 | (hashes >> 24).view(np.int64))
    bounds = group_bounds(keys)
    group_text_ids = keys[bounds[:-1]] >> 40
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, group_text_ids, np.diff(bounds))
    return np.bincount(group_text_ids, minlength=n_texts), max_counts

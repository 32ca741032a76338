"""Licence detection in document text.

A logistic regression on word n-grams classifies each paragraph as a licence family or as unknown.
It is trained on augmented templates embedded in corpus paragraphs, and calibrated on held-out
examples. Each prediction is confirmed by a word-level alignment of the paragraph against the
templates of the predicted family.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    HashLookup,
    change_mask,
    list_bounds,
    sequence_ids,
    sequence_ids_at,
    window_hashes,
)
from txrisk.llm.corpus import map_texts, select_texts
from txrisk.llm.edit_distance import Pattern
from txrisk.llm.licence_templates import HARD_NEGATIVES, default_templates
from txrisk.llm.softmax import Softmax, SparseRows, fit_softmax
from txrisk.llm.words import Words

UNKNOWN = "unknown"
NGRAM_WIDTHS = (1, 2, 3)
EXAMPLES_PER_FAMILY = 300

_WRAPPED_LINE = r"([^.!?\s])[ \t\r]*\n([ \t]*\S)"
# Matching corpus paragraphs may be licence notices, so they are not used as negative examples.
_NOTICE_CANDIDATE_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|permission|public domain|redistribut|\bunder\b"
)
_MAX_EXAMPLE_LENGTH = 2_000
_FINDING_SCHEMA = (
    "struct<paragraph: int, family: string, probability: double, similarity: double,"
    " confirmed: boolean>"
)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier over the n-grams in `vocabulary`. Class 0 of `families` is `UNKNOWN`."""

    families: list[str]
    vocabulary: HashLookup
    classifier: Softmax
    templates: dict[str, list[Pattern]]

    def probabilities(self, paragraphs: Words) -> np.ndarray:
        return self.classifier.probabilities(_features(paragraphs, self.vocabulary))

    def similarity(self, family: str, words: Sequence[bytes]) -> float:
        """Return the best edit similarity between a template of `family` and a span of `words`."""
        return max(
            1 - pattern.closest(words)[0] / pattern.length
            for pattern in self.templates[family]
        )


def fit_licences(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = 2_000,
    seed: int = 0,
) -> LicenceModel:
    """Train a classifier for the families in `templates`, by default the common public licences.

    Up to `max_paragraphs` paragraphs are sampled from `docs` as background text.
    Training is deterministic, and an empty corpus still produces a usable model.
    """
    templates = templates or default_templates()
    families = [UNKNOWN, *templates]
    vocab_texts = [
        *HARD_NEGATIVES,
        *(text for texts in templates.values() for text in texts),
    ]
    vocabulary = HashLookup(
        np.concatenate([hashes for hashes, _ in _ngrams(_tokenize(vocab_texts))])
    )
    paragraphs = _sample_background_paragraphs(select_texts(docs), max_paragraphs)
    rng = random.Random(seed)

    def build_examples(background: list[str]) -> tuple[SparseRows, np.ndarray]:
        labelled = [(text, 0) for text in ("", *background)]
        for label, texts in enumerate([HARD_NEGATIVES, *templates.values()]):
            sampled = rng.choices(texts, k=EXAMPLES_PER_FAMILY)
            labelled += [
                (_augment_template(text, background, rng), label) for text in sampled
            ]
        texts, labels = zip(*labelled)
        return _features(_tokenize(texts), vocabulary), np.array(labels)

    shape = len(vocabulary.known), len(families)
    classifier = fit_softmax(*build_examples(paragraphs[::2]), shape).calibrated(
        *build_examples(paragraphs[1::2])
    )
    patterns = {family: _patterns(texts) for family, texts in templates.items()}
    return LicenceModel(families, vocabulary, classifier, patterns)


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = 0.85
) -> DataFrame:
    """Classify every paragraph of every document, in one pass without a shuffle.

    A paragraph ends at a blank line, or at a line break after the end of a sentence. `findings`
    lists the paragraphs classified as a licence family, with the probability and template
    similarity of each. A finding is confirmed if its similarity is at least `min_similarity`.
    `licence` is the family of the most probable confirmed finding (the earliest on ties), and
    `families` lists all confirmed families. If there are none, as for empty text, `licence` is
    `UNKNOWN`.

    Returns `doc_id`, `licence`, `families` and `findings`. See `txrisk.llm` for invalid row
    handling.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        paragraphs = _split_paragraphs(batch["text"])
        words = Words.normalised(paragraphs.flatten())
        bounds = list_bounds(paragraphs)
        probabilities = model.probabilities(words)
        classes = probabilities.argmax(axis=1)
        findings = [[] for _ in range(len(batch))]
        positives = np.flatnonzero(classes)
        for idx, row in zip(positives, sequence_ids_at(bounds, positives)):
            family = model.families[classes[idx]]
            probability = probabilities[idx].max()
            similarity = model.similarity(
                family, words.between(*words.bounds[idx : idx + 2])
            )
            finding = (
                idx - bounds[row],
                family,
                probability,
                similarity,
                similarity >= min_similarity,
            )
            findings[row].append(finding)
        return {"doc_id": batch["doc_id"], "findings": findings}

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    best_pos = F.array_position(
        confirmed["probability"], F.array_max(confirmed["probability"])
    )
    licence = F.coalesce(
        F.get(confirmed["family"], best_pos.cast("int") - 1), F.lit(UNKNOWN)
    )
    families = F.sort_array(F.array_distinct(confirmed["family"]))
    scanned = map_texts(
        select_texts(docs),
        scan_batch,
        f"doc_id long, findings array<{_FINDING_SCHEMA}>",
    )
    return scanned.select(
        "doc_id", licence.alias("licence"), families.alias("families"), "findings"
    )


def _split_paragraphs(texts: pa.Array) -> pa.ListArray:
    unwrapped = pc.replace_substring_regex(texts, _WRAPPED_LINE, r"\1 \2")
    return pc.split_pattern_regex(unwrapped, r"\n\s*")


def _sample_background_paragraphs(texts: DataFrame, limit: int) -> list[str]:
    def split_batch(batch: pa.RecordBatch) -> dict:
        return {"text": _split_paragraphs(batch["text"]).flatten()}

    sampled_ids = (
        texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    paragraphs = map_texts(
        texts.join(F.broadcast(sampled_ids), "doc_id"), split_batch, "text string"
    )
    is_background = (F.length("text") <= _MAX_EXAMPLE_LENGTH) & ~F.col("text").rlike(
        _NOTICE_CANDIDATE_PATTERN
    )
    shuffled = (
        paragraphs.filter(is_background).distinct().orderBy(F.xxhash64("text"), "text")
    )
    return [row.text for row in shuffled.take(limit)]


def _augment_template(
    template: str, background: Sequence[str], rng: random.Random
) -> str:
    """Apply word dropout to `template` and, half of the time, embed it in background text."""
    words = [word for word in template.split() if rng.random() > 0.03]
    context = (
        rng.choice(background).split() if background and rng.random() < 0.5 else []
    )
    insert_at = rng.randint(0, len(context))
    return " ".join([*context[:insert_at], *words, *context[insert_at:]])


def _tokenize(texts: Sequence[str]) -> Words:
    return Words.normalised(pa.array(texts, pa.string()))


def _patterns(texts: Sequence[str]) -> list[Pattern]:
    words = _tokenize(texts)
    non_empty = np.flatnonzero(words.counts)
    return [Pattern(words.between(*words.bounds[idx : idx + 2])) for idx in non_empty]


def _ngrams(paragraphs: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their paragraph indices for each n-gram width."""
    hashes = paragraphs.hashes()
    paragraph_ids = sequence_ids(paragraphs.bounds)
    for width in NGRAM_WIDTHS:
        ngrams = window_hashes(hashes, width)
        end_paragraph_ids = paragraph_ids[width - 1 :]
        within_paragraph = paragraph_ids[: len(ngrams)] == end_paragraph_ids
        yield ngrams[within_paragraph], end_paragraph_ids[within_paragraph]


def _features(paragraphs: Words, vocabulary: HashLookup) -> SparseRows:
    """Build binary n-gram features, so a notice's weight is independent of paragraph length."""
    packed_indices = []
    for hashes, paragraph_ids in _ngrams(paragraphs):
        positions, features = vocabulary.find(hashes)
        packed_indices.append(paragraph_ids[positions] << 32 | features)
    packed_indices = np.sort(np.concatenate(packed_indices))
    packed_indices = packed_indices[change_mask(packed_indices)]
    bounds = np.searchsorted(packed_indices >> 32, np.arange(len(paragraphs.bounds)))
    return SparseRows(packed_indices & 0xFFFFFFFF, bounds)

"""Toxicity scoring based on the clauses that `abuse_grammar` accepts.

A text's evidence is the sum of its clause weights, and a logistic function maps it to a score.
Labels are used to learn additional insults, in any language in the corpus, and to calibrate scores.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.abuse_grammar import (
    CLAUSE_END,
    INSULT,
    SLIGHT,
    Lexicon,
    clause_grammar,
    tokenize,
)
from txrisk.llm.arrays import list_column, sequence_sums
from txrisk.llm.boosting import sigmoid
from txrisk.llm.corpus import (
    map_batches,
    map_texts,
    deduplicate_by_key,
    sanitised_text,
    text_slices,
    select_texts,
    working_tables,
)
from txrisk.llm.labelled import training_sample
from txrisk.llm.transducers import Transducer
from txrisk.sources.workspace import materialize

STEM_LENGTHS = range(4, 8)

# Thresholds for a learned entry: the minimum number of toxic texts that contain it, and its minimum
# likelihood ratio between toxic and non-toxic texts.
MIN_TOXIC_TEXTS = 3
MIN_RATIO = {SLIGHT: 7, INSULT: 250}

# An entry needs MIN_VOTES votes, plus one per 500 toxic texts. A toxic text contributes the most
# votes while no selected entry covers it. Non-toxic texts subtract votes, with a smaller penalty
# for slights because a single slight is not enough to flag a text.
MIN_VOTES = 4.5
VOTES_BY_KNOWN_ENTRIES = np.array([2.5, 1, 1, 1, 0])
VOTES_AGAINST = {INSULT: 2.5, SLIGHT: 0.1}

# L2 regularisation strength towards the default calibration, which matters when labels are scarce.
_CURVE_PRIOR = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Scores text as `sigmoid(intercept + slope * log(1 + evidence))`. Usable without fitting."""

    lexicon: Lexicon = field(default_factory=Lexicon.with_entries)
    intercept: float = -4.0
    slope: float = 7.0
    grammar: Transducer = field(default_factory=clause_grammar, repr=False)

    def matches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the accepted clauses of all `texts`, their weights, and per-text offsets."""
        trigger = self.lexicon.trigger_pattern()
        lowered = pc.utf8_lower(texts.fill_null(""))
        candidate_idx = np.flatnonzero(pc.match_substring_regex(lowered, trigger))
        by_text = pc.split_pattern_regex(lowered.take(candidate_idx), CLAUSE_END)
        triggered = np.flatnonzero(pc.match_substring_regex(by_text.flatten(), trigger))
        clauses = by_text.flatten().take(triggered)
        symbols = map(self.lexicon.symbols_of, clauses.to_pylist())
        weights = np.fromiter(map(self.grammar.weigh, symbols), float)
        accepted = np.flatnonzero(weights)
        text_idx = candidate_idx[
            by_text.value_parent_indices().to_numpy()[triggered[accepted]]
        ]
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return clauses.take(accepted), weights[accepted], bounds

    def evidence(self, texts: pa.Array) -> np.ndarray:
        _, weights, bounds = self.matches(texts)
        return sequence_sums(weights, bounds)

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * np.log1p(evidence))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, block_size: int = 2_000
) -> ToxicityModel:
    """Fit a model to `labels.toxic` on a sample of at most `max_rows` labelled documents.

    The sample is deduplicated by text and label. Insults are selected from all words and stems that
    occur in toxic texts but rarely in others. Candidates are fetched `block_size` at a time, which
    does not affect the result. Null labels and conflicting labels for a document are ignored.
    No insults are learned unless both classes are present. With no labels, the result is the
    default model.
    """
    with working_tables(docs.sparkSession):
        labelled = training_sample(select_texts(docs), labels, "toxic", max_rows)
        sample = materialize(_deduplicate_sample(materialize(labelled)))
        entries = _select_covering_entries(sample, block_size)
        return _fit_platt_scaling(ToxicityModel(Lexicon.with_entries(entries)), sample)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute `doc_id`, `score` and the matched `clauses` with their weights in a single pass.

    A text with no matches, such as an empty one, gets the model's lowest score. Malformed rows are
    handled as described in `txrisk.llm`.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        clauses, weights, bounds = model.matches(batch["text"])
        matched = pa.StructArray.from_arrays([clauses, weights], ["clause", "weight"])
        return {
            "doc_id": batch["doc_id"],
            "score": model.scores(sequence_sums(weights, bounds)),
            "clauses": list_column(bounds, matched),
        }

    schema = "doc_id long, score double, clauses array<struct<clause: string, weight: double>>"
    return map_texts(select_texts(docs), score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, filtering them as they are read."""

    @F.arrow_udf("boolean")
    def is_non_toxic(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch({"text": texts})])
        evidence = np.concatenate(
            [[], *(model.evidence(batch["text"]) for batch in slices)]
        )
        return pa.array(model.scores(evidence) < threshold)

    return deduplicate_by_key(docs).filter(is_non_toxic(sanitised_text()))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep the lowest `doc_id` for each text and label, shuffling digests instead of full texts."""
    first_docs = sample.groupBy(F.sha2("text", 256), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(F.broadcast(first_docs.select("doc_id")), "doc_id", "left_semi")


def _extract_lexicon_entries(texts: pa.Array) -> list[set[str]]:
    """Return the lexicon entries that would match each text: its words and their stems."""
    entries = []
    for text in pc.utf8_lower(texts).to_pylist():
        words = {token for token in tokenize(text) if token[0].isalnum()}
        stems = {
            word[:n] + "*" for n in STEM_LENGTHS for word in words if len(word) > n
        }
        entries.append(words | stems)
    return entries


def _candidate_entries(sample: DataFrame, class_counts: dict[int, int]) -> DataFrame:
    """Return entries that meet the count and ratio thresholds, with their toxic `texts` indices."""
    toxic_texts = sample.filter("label = 1")
    toxic_ids = np.sort(toxic_texts.select("doc_id").toArrow()["doc_id"].to_numpy())

    def count_entries(batch: pa.RecordBatch) -> dict:
        total_counts, toxic_counts = Counter(), Counter()
        for entries, label in zip(
            _extract_lexicon_entries(batch["text"]), batch["label"].to_pylist()
        ):
            total_counts.update(entries)
            toxic_counts.update(entries if label else ())
        return {
            "entry": list(total_counts),
            "n_texts": list(total_counts.values()),
            "n_toxic": [toxic_counts.get(entry, 0) for entry in total_counts],
        }

    def list_entries(batch: pa.RecordBatch) -> dict:
        return {
            "number": np.searchsorted(toxic_ids, batch["doc_id"].to_numpy()),
            "entries": [
                list(entries) for entries in _extract_lexicon_entries(batch["text"])
            ],
        }

    inverted_index = (
        map_texts(toxic_texts, list_entries, "number int, entries array<string>")
        .select("number", F.explode("entries").alias("entry"))
        .groupBy("entry")
        .agg(F.collect_list("number").alias("texts"))
    )
    n_toxic = F.col("n_toxic")
    n_harmless = F.col("n_harmless")
    ratio = F.coalesce(
        F.try_divide(n_toxic / class_counts[1], n_harmless / class_counts[0]),
        F.lit(np.inf),
    )
    return (
        map_texts(sample, count_entries, "entry string, n_texts long, n_toxic long")
        .groupBy("entry")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
        .withColumn("n_harmless", F.col("n_texts") - n_toxic)
        .withColumn("ratio", ratio)
        .filter((n_toxic >= MIN_TOXIC_TEXTS) & (F.col("ratio") >= MIN_RATIO[SLIGHT]))
        .join(inverted_index, "entry")
    )


def _select_covering_entries(sample: DataFrame, block_size: int) -> dict[str, str]:
    """Run greedy set cover on the toxic texts twice: for slights and for high-confidence insults.

    By counts alone, rare words shared by a few toxic texts are indistinguishable from insults.
    They are excluded because they add no coverage beyond the true insults, which are selected first.
    """
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return {}
    candidates = materialize(_candidate_entries(sample, class_counts))
    selected = {}
    for symbol, min_ratio in MIN_RATIO.items():
        penalty = VOTES_AGAINST[symbol] * F.col("n_harmless")
        eligible = candidates.filter(F.col("ratio") >= min_ratio).withColumn(
            "against", penalty
        )
        selected |= dict.fromkeys(
            _greedy_cover(eligible, class_counts[1], block_size), symbol
        )
    return selected


class _CandidateBlock:
    """A block of candidates, stored as pairs of an `entry` and a toxic `text` it can still cover."""

    def __init__(
        self, rows: pa.RecordBatch | pa.Table, selected: dict[str, np.ndarray]
    ):
        self.names = rows["entry"].to_pylist()
        roots = [name.removesuffix("*") for name in self.names]
        self.roots = np.array(roots, np.dtypes.StringDType())
        self.against = rows["against"].to_numpy()
        self.entry = np.repeat(
            np.arange(len(rows)), pc.list_value_length(rows["texts"]).to_numpy()
        )
        self.text = pc.list_flatten(rows["texts"]).to_numpy()
        for name, covered in selected.items():
            self.close(name, covered)

    def votes(self, cover_counts: np.ndarray) -> np.ndarray:
        positive_votes = VOTES_BY_KNOWN_ENTRIES[cover_counts][self.text]
        return np.bincount(self.entry, positive_votes, len(self.names)) - self.against

    def close(self, name: str, covered: np.ndarray) -> None:
        """Stop counting `covered` texts towards `name` and any longer or shorter stem of it."""
        root = np.array(name.removesuffix("*"), self.roots.dtype)
        shares_stem = np.strings.startswith(self.roots, root) | np.strings.startswith(
            root, self.roots
        )
        is_active = ~(shares_stem[self.entry] & np.isin(self.text, covered))
        self.entry, self.text = self.entry[is_active], self.text[is_active]


def _greedy_cover(candidates: DataFrame, n_texts: int, block_size: int) -> list[str]:
    """Repeatedly select the candidate with the most votes until none reaches the threshold.

    Ties go to the entry found in the most toxic texts, then to the most specific. Votes never
    increase, so a block's best candidate is the global best while it ranks no lower than the block's
    last candidate did when fetched. After that, all candidates are re-ranked on the updated coverage.
    """
    min_votes = MIN_VOTES + n_texts / 500
    cover_counts = np.zeros(n_texts, int)
    selected = {}
    entry = F.col("entry")
    tie_breakers = [
        -F.col("n_toxic"),
        "n_texts",
        entry.endswith("*"),
        -F.length(entry),
        entry,
    ]
    unscored = candidates.withColumn("votes", F.lit(0.0))

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = pa.array(_CandidateBlock(batch, selected).votes(cover_counts))
            yield batch.drop_columns("votes").append_column("votes", votes)

    while True:
        scored = map_batches(unscored, compute_votes, unscored.schema.toDDL())
        ranked = scored.filter(F.col("votes") >= min_votes).orderBy(
            F.desc("votes"), *tie_breakers
        )
        rows = ranked.limit(block_size).orderBy(*tie_breakers).toArrow()
        if not len(rows):
            return list(selected)
        block, votes = _CandidateBlock(rows, selected), rows["votes"].to_numpy()
        is_last_block = len(rows) < block_size
        cutoff = (
            (min_votes, -len(rows))
            if is_last_block
            else min(zip(votes, -np.arange(len(rows))))
        )
        while (votes.max(), -(best := votes.argmax())) >= cutoff:
            text_idx = block.text[block.entry == best]
            covered = text_idx[VOTES_BY_KNOWN_ENTRIES[cover_counts[text_idx]] > 0]
            selected[block.names[best]] = covered
            cover_counts[covered] += 1
            block.close(block.names[best], covered)
            votes = block.votes(cover_counts)
        if is_last_block:
            return list(selected)


def _fit_platt_scaling(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling, using Newton's method with a bounded step size."""

    def compute_evidence(batch: pa.RecordBatch) -> dict:
        return {"evidence": model.evidence(batch["text"]), "label": batch["label"]}

    evidence_df = map_texts(sample, compute_evidence, "evidence double, label int")
    histogram = np.array(
        sorted(evidence_df.groupBy("evidence", "label").count().collect())
    )
    evidence, labels, counts = histogram.reshape(-1, 3).T
    inputs = np.column_stack([np.ones_like(evidence), np.log1p(evidence)])
    params = prior_mean = np.array([model.intercept, model.slope])
    for _ in range(100):
        predicted = sigmoid(inputs @ params)
        gradient = inputs.T @ (counts * (predicted - labels)) + _CURVE_PRIOR * (
            params - prior_mean
        )
        hessian = (inputs.T * (counts * predicted * (1 - predicted))) @ inputs
        step = np.linalg.solve(hessian + _CURVE_PRIOR * np.eye(2), gradient)
        params = params - step / max(1.0, 2 * np.abs(step).max())
    return replace(model, intercept=float(params[0]), slope=float(params[1]))

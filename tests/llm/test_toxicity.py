"""Tests for clause-level toxicity scoring. The abusive sentences are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import collect_by_id, documents, random_text
from txrisk.llm import toxicity
from txrisk.llm.abuse_grammar import ALPHABET, INSULT, build_cascade
from txrisk.sources.literals import create_small_dataframe

MODEL = toxicity.ToxicityModel()
TRANSDUCERS = build_cascade()
INSULTS = ["grobnik", "zwarple", "drumkot"]
LONG_TOXIC = " ".join(f"r{n}" for n in range(3000)) + " grobnik"


@pytest.mark.parametrize(
    "text, evidence",
    [
        ("What an idiot.", 1),
        ("You are an IDIOT!", 2),
        ("You stupid idiot", 3),
        ("Idiot. Idiot. You are right.", 2),
        ("An idiotic plan", 0),
        ("Take out the trash.", 0.5),
        ("You are trash.", 1),
        ("You are not an idiot.", 0),
        ("You aren’t stupid.", 0),
        ("Not now, you idiot.", 2),
        ('She said "you idiot".', 0.2),
        ('He wrote "sorry." You are scum.', 2),
        ("I will kill you.", 3),
        ("I am going to hurt them", 3),
        ("I will never hurt you.", 0),
        ("This will kill the process.", 0),
        ("He said he will shoot them.", 0.6),
    ],
)
def test_evidence_depends_on_clause_structure(text, evidence):
    assert MODEL.evidence(pa.array(["", text, None])) == pytest.approx([0, evidence, 0])


@given(st.lists(st.sampled_from(ALPHABET), max_size=15))
@settings(database=None, deadline=None)
def test_composed_transducer_matches_sequential_application(symbols):
    weight, inputs = 1.0, symbols
    for transducer in TRANSDUCERS:
        weight *= transducer.weigh(inputs)
        state, outputs = 0, []
        for symbol in inputs:
            state, output, _ = transducer.arcs[state][symbol]
            outputs.append(output)
        inputs = outputs
    assert MODEL.grammar.weigh(symbols) == pytest.approx(weight)


def test_learns_foreign_language_insults_by_stem(spark):
    texts = {
        n: random_text(40, n) + f" grobnik{n}" * (n % 8 == 0) + " grobian"
        for n in range(400)
    }
    labels = [(n, int(n % 8 == 0)) for n in range(200)]
    docs = documents(spark, texts)
    model = toxicity.fit_toxicity(
        docs, create_small_dataframe(spark, labels, "doc_id long, toxic int")
    )
    scores = collect_by_id(toxicity.score_toxicity(docs, model), "score")
    assert model.lexicon.stems == {"grobnik": INSULT}
    assert {n for n, score in scores.items() if score >= 0.5} == set(range(0, 400, 8))


def fit_sample_model(
    spark, extra_toxic: list[str], **options
) -> toxicity.ToxicityModel:
    """Fit a model on 100 non-toxic texts, ten texts per synthetic insult, and `extra_toxic`."""
    toxic = [
        f"{random_text(40, 100 + n)} {word}" for n, word in enumerate(INSULTS * 10)
    ] + extra_toxic
    texts = dict(enumerate([random_text(40, n) for n in range(100)] + toxic))
    labels = create_small_dataframe(
        spark, [(n, int(n >= 100)) for n in texts], "doc_id long, toxic int"
    )
    return toxicity.fit_toxicity(documents(spark, texts), labels, **options)


def test_duplicates_of_long_toxic_text_count_once(spark):
    baseline = fit_sample_model(spark, [LONG_TOXIC])
    duplicated = fit_sample_model(spark, [LONG_TOXIC] * 100)
    assert [duplicated.lexicon.words.get(word) for word in INSULTS] == [INSULT] * 3
    assert duplicated.lexicon == baseline.lexicon
    assert (duplicated.intercept, duplicated.slope) == (
        baseline.intercept,
        baseline.slope,
    )


def test_near_duplicates_do_not_displace_insults_from_lexicon(spark):
    model = fit_sample_model(spark, [f"{LONG_TOXIC} {n}" for n in range(20)])
    assert [model.lexicon.words.get(word) for word in INSULTS] == [INSULT] * 3


def test_lexicon_is_independent_of_block_size(spark):
    tied = [f"{INSULTS[n % 3]}s snarfle{n % 2} blorting quaggy {n}" for n in range(9)]
    expected = fit_sample_model(spark, tied).lexicon
    assert [
        fit_sample_model(spark, tied, block_size=size).lexicon for size in (1, 7)
    ] == [expected, expected]


def test_detects_toxicity_at_end_of_long_text_and_keeps_empty_texts(spark):
    docs = documents(
        spark,
        {1: None, 2: "", 3: f"{random_text(80_000, 1)}. You moron!", 4: "Good day."},
    )
    clauses = collect_by_id(toxicity.score_toxicity(docs, MODEL), "clauses")
    assert clauses == {1: [], 2: [], 3: [(" you moron", 2.0)], 4: []}
    filtered = toxicity.drop_toxic(docs, MODEL)
    assert (filtered.columns, collect_by_id(filtered, "text")) == (
        docs.columns,
        {1: None, 2: "", 4: "Good day."},
    )

"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.literals import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "start anchor marks size count label score line line_no site copy copies rank target row"
    " component_id tile weight n_removed item_id a.b"
).split()


def random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(
    text: str, n_edits: int, seed: int, vocabulary: int = 5000
) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_words = [f"x{rng.randrange(vocabulary)}"]
        words[pos : pos + 1] = rng.choice(
            [new_words, new_words + words[pos : pos + 1], []]
        )
    return " ".join(words)


def make_overlapping_texts(seed: int) -> dict[int, str | None]:
    """Generate exact duplicates, near-duplicates, periodic texts and edge cases.

    About a third of the texts share a common passage.
    """
    base = random_text(120, seed)
    passage = random_text(30, seed + 1)
    texts = [
        *[None, "", " \t\n", "one", "One", "Größe 大 " * 40, "a" * 400, "ab " * 150],
        *[base] * 12,
        base.upper().replace(" ", " \r\n\x0b\x0c"),
        base.replace(" ", " "),
        *[apply_random_edits(base, 1 + n % 6, n, vocabulary=3) for n in range(40)],
        *[
            f"{random_text(n % 25, 100 + n)} {passage} {random_text(n % 7, 200 + n)}"
            for n in range(40)
        ],
        *[random_text(150, 300 + n, vocabulary=2) for n in range(8)],
        *[random_text(n, 400) for n in (4, 5, 19, 20, 21)],
        f"{random_text(60_000, 500)} {random_text(25, 500)}",
    ]
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), len(texts) - 2)]
    return dict(zip(ids, rng.sample(texts, len(texts))))


def documents(
    spark: SparkSession, texts: dict, sources: dict | None = None
) -> DataFrame:
    """Build a documents DataFrame that reduces to `texts` after input cleaning.

    Adds a row with a null id, a duplicate row, a second text for one id, and conflicting columns.
    """
    rows = [
        (doc_id, text, (sources or {}).get(doc_id)) for doc_id, text in texts.items()
    ]
    for doc_id, text, source in rows[:1]:
        rows += [
            (None, text, source),
            rows[-1],
            (doc_id, f"{text or ''} and more", source),
        ]
    extra_cols = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(3)
        .select("*", *extra_cols)
    )


def collect_by_id(df: DataFrame, col_name: str) -> dict:
    pairs = df.select("doc_id", col_name).collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)

"""End-to-end tests of the queries and pipeline on the sample corpus, edge cases and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_same_rows, collect_records
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents, apply_random_edits, random_text
from txrisk.llm import queries
from txrisk.llm.__main__ import main
from txrisk.sources.workspace import materialize

COLUMNS = {
    queries.repeated_word_removal: "doc_id n_words n_removed kept_sha256",
    queries.licence_scan: "doc_id licence families findings",
    queries.source_mix: "doc_id size source_size target taken copies source",
    queries.benchmark_contamination: "doc_id contaminated item_ids least_distance",
    queries.boilerplate_removal: "doc_id n_lines n_removed text",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.repeated_byte_removal: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.nearest_embeddings: "query_id rank vec_id score",
    queries.near_duplicate_groups: "doc_id n_shingles component_id",
    queries.toxicity_scores: "doc_id held_out score predicted",
    corpus_pipeline.run: "doc_id text lang source n_chars copy",
}


def read_column_by_id(folder, table_name: str, column: str) -> dict:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


def test_repeated_word_removal(spark, folder, texts):
    expected = brute_force.remove_repeated_words(texts, 20)
    for row in expected:
        row["kept_sha256"] = sha256(row.pop("kept_text").encode())
    assert_same_rows(queries.repeated_word_removal(spark, str(folder)), expected)


def test_repeated_byte_removal(spark, folder, texts):
    expected = brute_force.remove_repeated_bytes(texts, 100)
    for row in expected:
        kept_bytes, row["n_spans"] = row.pop("kept"), len(row.pop("removed"))
        row |= {
            "n_removed": row["n_bytes"] - len(kept_bytes),
            "kept_sha256": sha256(kept_bytes),
        }
    assert_same_rows(queries.repeated_byte_removal(spark, str(folder)), expected)


def test_near_duplicate_groups(spark, folder, texts):
    groups = queries.near_duplicate_groups(spark, str(folder))
    assert_same_rows(groups, brute_force.near_duplicate_groups(texts))


def test_nearest_embeddings_via_cli(spark, folder, tmp_path):
    embeddings = read_column_by_id(folder, "embeddings", "embedding")
    expected = brute_force.top_inner_products(
        embeddings, range(0, len(embeddings), 100), 10
    )
    main(["nearest_embeddings", "--data", str(folder), "--target", str(tmp_path)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_boilerplate_removal(spark, sample_data):
    texts, sources = (
        read_column_by_id(sample_data, "documents", column)
        for column in ("text", "source")
    )
    cleaned = collect_by_id(
        queries.boilerplate_removal(spark, str(sample_data)), "text"
    )
    assert texts != cleaned == brute_force.without_boilerplate(texts, sources, 5)


def test_removes_footer_shared_by_all_five_sources(spark, tmp_path):
    bodies = {n: random_text(10, n) + "\nOn four sites." * (n < 4) for n in range(5)}
    texts = [f"{text}\nOn five sites." for text in bodies.values()]
    table = pa.table({"doc_id": list(bodies), "text": texts, "source": list("abcde")})
    pq.write_table(table, tmp_path / "documents.parquet")
    data_dir = str(tmp_path)
    stage_output = corpus_pipeline.remove_boilerplate(
        spark, queries.read(spark, data_dir), data_dir
    )
    assert collect_by_id(queries.boilerplate_removal(spark, data_dir), "text") == bodies
    assert collect_by_id(stage_output, "text") == bodies


def test_benchmark_contamination(spark, folder, texts):
    items = read_column_by_id(folder, "benchmark", "text")
    expected = {
        n: [k for k, item in items.items() if item in text] for n, text in texts.items()
    }
    assert (
        collect_by_id(queries.benchmark_contamination(spark, str(folder)), "item_ids")
        == expected
    )


def test_licence_scan(spark, folder, texts):
    families = {
        "MIT License": "mit",
        "Apache License": "apache",
        "General Public": "gpl",
        "CC BY-NC": "cc-by-nc",
        "rights reserved": "proprietary",
    }
    expected = {
        n: [families[phrase] for phrase in families if phrase in text]
        for n, text in texts.items()
    }
    assert (
        collect_by_id(queries.licence_scan(spark, str(folder)), "families") == expected
    )


def test_source_mix(spark, folder, texts):
    rows = collect_records(queries.source_mix(spark, str(folder)))
    sampled_words = Counter()
    sizes = {n: len(brute_force.split_words(text)) for n, text in texts.items()}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    for row in rows:
        assert (
            row["taken"] <= 2 * row["size"] and row["target"] <= 2 * row["source_size"]
        )
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for (source, target), n_words in sampled_words.items():
        assert (
            abs(n_words - target)
            <= max(r["size"] for r in rows if r["source"] == source) / 2
        )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, label):
    labels = read_column_by_id(data_root / "sf0.1", "labels", label)
    correct_by_class = {0: [], 1: []}
    for row in query(spark, str(data_root / "sf0.1")).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        if row.held_out and row.doc_id in labels:
            correct_by_class[labels[row.doc_id]].append(
                row.predicted == labels[row.doc_id]
            )
    assert all(
        sum(correct) > 0.9 * len(correct) for correct in correct_by_class.values()
    )


def test_training_labels_exclude_held_out_documents(spark, folder):
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, str(folder)).collect()
    }
    labels = read_column_by_id(folder, "labels", "toxic")
    assert training_ids == {n for n in labels if zlib.crc32(str(n).encode()) % 5}


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = {n: random_text(60, n) for n in range(12)} | {
        20: None,
        21: "",
        22: random_text(60_000, 22),
    }
    footer = random_text(40, 99)
    item = read_column_by_id(folder, "benchmark", "text")[0]
    texts = clean | {n: f"{clean[n]}\n{footer}" for n in range(12)}
    # The insult is synthetic. The near-duplicate only matches once the original's footer is removed.
    texts |= {
        30: "You stupid idiot.",
        31: apply_random_edits(clean[0], 1, 1),
        32: f"{random_text(50, 32)} {item}",
    }
    docs = documents(spark, texts, {n: f"site {n}" for n in range(12)})
    docs = docs.withColumn("n_chars", F.length("text"))

    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30}, set(), {31}, {32}]
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(folder)))
        remaining_ids -= dropped_ids
        assert (docs.dtypes, set(collect_by_id(docs, "text"))) == (
            input_dtypes,
            remaining_ids,
        )
    assert collect_by_id(docs, "text") == clean
    assert collect_by_id(docs, "n_chars")[0] == len(clean[0])
    mixed = corpus_pipeline.mix_sources(spark, docs, str(folder)).collect()
    assert Counter(row.doc_id for row in mixed) == {
        **dict.fromkeys(range(12), 2),
        22: 1,
    }


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for table in ("documents", "embeddings", "labels", "benchmark"):
        filename = f"{table}.parquet"
        pq.write_table(
            pq.read_schema(folder / filename).empty_table(), tmp_path / filename
        )

    def collect_columns_and_rows(query):
        result = query(spark, str(tmp_path))
        return " ".join(result.columns), result.collect()

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(collect_columns_and_rows, COLUMNS))
    assert results == [(columns, []) for columns in COLUMNS.values()]


def test_invalid_utf8_is_read_as_replacement_character(spark, tmp_path):
    # Synthetic texts, deliberately corrupted with Latin-1 bytes and a truncated UTF-8 sequence.
    item, duplicate = (
        b"caf\xe9 " + random_text(40, n).encode() + b" \xc3" for n in (1, 2)
    )
    texts = [item, duplicate, duplicate, b"\xff You stupid idiot."]
    tables = {
        "documents": {
            "doc_id": range(4),
            "text": pa.array(texts).view("string"),
            "source": "abcd",
        },
        "benchmark": {"item_id": [7], "text": pa.array([item]).view("string")},
        "labels": {"doc_id": range(4), "quality": [1, 1, 1, 0], "toxic": [0, 0, 0, 1]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    n_bytes = len(duplicate.decode(errors="replace").encode())
    expected = {
        (queries.repeated_word_removal, "n_removed"): [0, 0, 42, 0],
        (queries.licence_scan, "licence"): ["unknown"] * 4,
        (queries.source_mix, "size"): [42, 42, 42, 4],
        (queries.benchmark_contamination, "item_ids"): [[7], [], [], []],
        (queries.boilerplate_removal, "n_removed"): [0] * 4,
        (queries.quality_scores, "predicted"): [1] * 4,
        (queries.repeated_byte_removal, "n_removed"): [0, 0, n_bytes, 0],
        (queries.near_duplicate_groups, "component_id"): [0, 1, 1, 3],
        (queries.toxicity_scores, "predicted"): [0, 0, 0, 1],
    }

    def collect_column(query, column):
        return [
            value
            for _, value in sorted(
                collect_by_id(query(spark, str(tmp_path)), column).items()
            )
        ]

    with ThreadPoolExecutor(4) as pool:
        pipeline_future = pool.submit(corpus_pipeline.run, spark, str(tmp_path))
        assert (
            dict(zip(expected, pool.map(collect_column, *zip(*expected)))) == expected
        )
    assert set(pipeline_future.result().select("doc_id").collect()) == {(1,)}

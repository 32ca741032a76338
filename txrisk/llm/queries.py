"""Queries that run the corpus operators on a data directory's standard tables with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import (
    boilerplate,
    debruijn,
    decontamination,
    jaccard,
    licences,
    mixing,
    quality,
    suffix_dedup,
    top_k,
    toxicity,
)
from txrisk.llm.labelled import is_held_out
from txrisk.sources import parquet

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUERY_STRIDE = 100


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return parquet.read(spark, f"{data_dir}/{table}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~is_held_out())


def standard_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE)


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that occurred earlier and summarise the result for each document."""
    deduplicated = debruijn.remove_repeated_words(read(spark, data_dir))
    return deduplicated.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop(
        "kept_text"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's declared licence and return it with the supporting paragraphs."""
    docs = read(spark, data_dir)
    return licences.scan_licences(docs, licences.fit_licences(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    plan = standard_mix(read(spark, data_dir))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    items = read(spark, data_dir, "benchmark")
    return decontamination.contamination_report(read(spark, data_dir), items)


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    n_lines = F.coalesce(F.array_size(boilerplate.split_lines(F.col("text"))), F.lit(0))
    docs = read(spark, data_dir).select(
        "doc_id", "source", "text", n_lines.alias("n_lines")
    )
    cleaned = boilerplate.remove_boilerplate(docs, count_as="n_removed")
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with boosted trees trained without the held-out labels."""
    docs = read(spark, data_dir)
    model = quality.fit_quality(docs, training_labels(spark, data_dir))
    return _with_prediction(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier and summarise the result for each document."""
    return suffix_dedup.remove_repeated_bytes(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = top_k.quantise_embeddings(read(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard.near_duplicate_groups(read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model trained without the held-out labels."""
    docs = read(spark, data_dir)
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    return _with_prediction(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


QUERIES = (
    repeated_word_removal,
    licence_scan,
    source_mix,
    benchmark_contamination,
    boilerplate_removal,
    quality_scores,
    repeated_byte_removal,
    nearest_embeddings,
    near_duplicate_groups,
    toxicity_scores,
)

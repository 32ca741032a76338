"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve the input columns. Null, empty and duplicate rows follow the rules of
`txrisk.llm`: a text with no words passes every filter but is excluded from the mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import boilerplate, decontamination, jaccard, mixing, queries, toxicity
from txrisk.llm.corpus import working_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity grammar on the labelled texts in `sf_dir` and drop documents it flags."""
    training_data = queries.read(spark, sf_dir), queries.training_labels(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(*training_data), queries.TOXICITY_THRESHOLD
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources and recompute `n_chars` if present.

    Texts duplicated in full across many sources are left for the next stage, which keeps one copy.
    """
    cleaned_df = boilerplate.remove_boilerplate(docs, spare_whole_texts=True)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix, returning one row per sampled document copy, numbered in `copy`."""
    return mixing.apply_mix(docs, queries.standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written as Parquet to the shared directory and read back by the next
    stage. It is deleted as soon as that stage has written its own output.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return queries.read(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        with working_tables(spark) as materialize_result:
            return materialize_result(stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))

"""Save and load fitted models at standalone paths, outside the registry.

Each directory is an MLlib `PipelineModel`, readable with `PipelineModel.load`. For a logistic
regression it also contains the weights as a single-row table in the registry's format.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.model import LinearModel
from txrisk.schemas import MODEL_VERSION_SCHEMA
from txrisk.sources import parquet
from txrisk.sources.literals import create_small_dataframe

WEIGHTS_SCHEMA = StructType(
    [MODEL_VERSION_SCHEMA["intercept"], MODEL_VERSION_SCHEMA["weights"]]
)


def save_model(
    spark: SparkSession,
    path: str,
    pipeline_model: PipelineModel,
    model: LinearModel | None = None,
) -> None:
    """Save a model at `path`, overwriting any existing model."""
    pipeline_model.write().overwrite().save(path)
    if model is not None:
        weights_df = create_small_dataframe(
            spark, [(model.intercept, model.weights)], WEIGHTS_SCHEMA
        )
        parquet.write(weights_df, f"{path}/weights")


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    """Read the single-row `intercept` and `weights` table of the logistic regression at `path`."""
    return spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights")


def load_model(spark: SparkSession, path: str) -> LinearModel:
    intercept, weights = read_weights(spark, path).first()
    return LinearModel(intercept, tuple(weights))

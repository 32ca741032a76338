"""The model registry: a Parquet table with one row per model version.

It grows by one row per training run, regardless of data size. For a full pipeline, the stages are
saved inside the registry before its row is appended. Version numbers are assigned without a lock,
so only one job at a time may publish to a registry.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.model import LinearModel, Model, MLlibModel
from txrisk.schemas import BIGINT, MODEL_VERSION_SCHEMA, STRING, TIMESTAMP, struct
from txrisk.settings import STAGING_VERSION
from txrisk.sources import filesystem, parquet
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.literals import create_small_dataframe

_ROLES, _STAGES = "_roles", "_stages"
_ROLE_SCHEMA = struct(role=STRING, model_version=BIGINT, decided_at=TIMESTAMP)


@dataclass(frozen=True)
class Registry:
    spark: SparkSession
    path: str

    def table(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], MODEL_VERSION_SCHEMA)
        return self.spark.read.schema(MODEL_VERSION_SCHEMA).parquet(self.path)

    def load_versions(self, *versions: int) -> dict[int, Model]:
        """Load the given versions, or all versions if none are given, in ascending order."""
        versions_df = self.table().select(
            "model_version", "intercept", "weights", "stages"
        )
        if versions:
            versions_df = versions_df.filter(F.col("model_version").isin(*versions))
        models: dict[int, Model] = {}
        for version, intercept, weights, stages_path in versions_df.collect():
            if version in models:
                raise ValueError(
                    f"model version {version} is registered twice in {self.path}"
                )
            if stages_path:
                models[version] = MLlibModel(PipelineModel.load(stages_path))
            else:
                models[version] = LinearModel(intercept, tuple(weights))
        if missing := sorted(set(versions) - set(models)):
            raise LookupError(
                f"model version {missing[0]} is not registered in {self.path}"
            )
        return dict(sorted(models.items()))

    def load(self, version: int | None = None) -> Model:
        """Load a model version, defaulting to the serving version."""
        version = self.serving_version() if version is None else version
        return self.load_versions(version)[version]

    def latest_version(self) -> int:
        """Return the highest version number, or 0 if the registry is empty."""
        return self.table().agg(F.max("model_version")).first()[0] or 0

    def version_from(self, source: str) -> int | None:
        """Return the version published by `source`, if any."""
        row = (
            self.table()
            .filter(F.col("source") == source)
            .select("model_version")
            .first()
        )
        return row.model_version if row else None

    def publish(self, model: Model, source: str) -> int:
        """Register `model` under the next version number and return that number."""
        version = self.latest_version() + 1
        if isinstance(model, MLlibModel):
            coefficients = (None, None)
            stages_path = f"{self.path}/{_STAGES}/{version}-{uuid.uuid4().hex}"
            model.stages.save(stages_path)
        else:
            coefficients = (model.intercept, model.weights)
            stages_path = None
        row = (version, datetime.now(timezone.utc), *coefficients, source, stages_path)
        parquet.write(
            create_small_dataframe(self.spark, [row], MODEL_VERSION_SCHEMA),
            self.path,
            "append",
        )
        return version

    def serving_version(self) -> int:
        """The version last put into service; the staging version until one has been."""
        is_dir = not filesystem.is_file(self.spark, self.path)
        role_log = is_dir and BatchLog.open(self.spark, f"{self.path}/{_ROLES}")
        if (
            serving_row := role_log
            and role_log.read().filter(F.col("role") == "serving").first()
        ):
            return serving_row.model_version
        if self.latest_version() < STAGING_VERSION:
            raise LookupError(
                f"no version in {self.path} has been put into service yet"
            )
        return STAGING_VERSION

    def serve(self, version: int) -> None:
        """Promote `version` to serving, keeping the history of earlier promotions."""
        self.load_versions(version)
        serving_row = ("serving", version, datetime.now(timezone.utc))
        role_log = BatchLog.create(
            self.spark, f"{self.path}/{_ROLES}", _ROLE_SCHEMA, ["role"]
        )
        role_log.append(create_small_dataframe(self.spark, [serving_row], _ROLE_SCHEMA))

    def copy_to(self, path: str) -> "Registry":
        """Create a new registry at `path` with this registry's versions."""
        parquet.write(self.table(), path)
        return Registry(self.spark, path)

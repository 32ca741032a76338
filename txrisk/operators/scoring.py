"""Score batch or streaming feature rows with registered models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import metrics
from txrisk.functions.numbers import first_true_name
from txrisk.model import Model
from txrisk.schemas import DOUBLE, EVENT_SCHEMA, FEATURES

ModelVersions = Mapping[int, Model]


def has_value_sql(field: str) -> str:
    """Build a null-safe SQL check that an event field is non-null and, if a double, finite."""
    finite_check = (
        f" AND abs({field}) < double('inf')"
        if EVENT_SCHEMA[field].dataType == DOUBLE
        else ""
    )
    return f"({field} IS NOT NULL{finite_check})"


def is_scorable() -> Column:
    """Check that all features are non-null and finite. Implausible values are scored as is."""
    return F.expr(" AND ".join(map(has_value_sql, FEATURES)))


def filter_scorable(rows: DataFrame) -> DataFrame:
    return rows.filter(is_scorable())


def filter_unscorable(rows: DataFrame) -> DataFrame:
    """Return unscorable rows, with `bad_feature` naming the first null or non-finite feature."""
    invalid_conditions = {
        name: F.expr(f"NOT {has_value_sql(name)}") for name in FEATURES
    }
    return rows.filter(~is_scorable()).withColumn(
        "bad_feature", first_true_name(invalid_conditions)
    )


def filter_labeled_scorable(rows: DataFrame) -> DataFrame:
    """Return the rows usable for training or evaluation: scorable and labelled 0 or 1."""
    return rows.filter(is_scorable() & metrics.is_labelled())


def with_score(rows: DataFrame, model: Model) -> DataFrame:
    """Add `fraud_probability` and `prediction` (1.0 for fraud, else 0.0) to scorable rows."""
    margin = F.col("_margin")
    score_exprs = {
        "fraud_probability": metrics.probability(margin),
        "prediction": (margin > 0).cast("double"),
    }
    return model.with_margin(rows, "_margin").withColumns(score_exprs).drop("_margin")


def with_margins(rows: DataFrame, **models: Model) -> DataFrame:
    """Add a margin column for each model, named after its keyword argument."""
    for name, model in models.items():
        rows = model.with_margin(rows, name)
    return rows


def compute_margins_by_version(
    rows: DataFrame, versions: ModelVersions, *keep_cols: Column | str
) -> DataFrame:
    """Return `keep_cols`, `model_version` and `margin` for each row and version in a single scan."""
    scored = with_margins(
        rows, **{f"_margin_{version}": model for version, model in versions.items()}
    )
    margin_structs = ", ".join(
        f"struct({version}L AS model_version, _margin_{version} AS margin)"
        for version in versions
    )
    return scored.select(*keep_cols, F.expr(f"inline(array({margin_structs}))"))

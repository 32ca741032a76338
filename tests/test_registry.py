"""Tests that the model registry and metric log retain every published version and logged run."""

import math

import pytest

from tests.rows import MODEL_VERSIONS, make_model
from txrisk.model import LinearModel
from txrisk.sources.metric_log import log_run, read_metrics
from txrisk.sources.registry import Registry


def test_versions_start_at_one_and_round_trip_exactly(spark, tmp_path):
    model_registry = Registry(spark, str(tmp_path / "registry"))
    model_v1 = make_model(0.1 + 0.2, tx_amount=-1e-17)
    model_v2 = make_model(1.0)
    assert [
        model_registry.publish(model_v1, "a"),
        model_registry.publish(model_v2, "b"),
    ] == [1, 2]
    assert model_registry.load_versions() == {1: model_v1, 2: model_v2}
    assert [model_registry.version_from("b"), model_registry.version_from("c")] == [
        2,
        None,
    ]


def test_load_from_empty_registry_raises(spark, tmp_path):
    with pytest.raises(LookupError, match="put into service"):
        Registry(spark, str(tmp_path / "registry")).load()


def test_only_registered_versions_can_be_served(spark, registry):
    model_registry = Registry(spark, registry)
    assert model_registry.load() == MODEL_VERSIONS[2]
    model_registry.serve(3)
    with pytest.raises(LookupError, match="version 9"):
        model_registry.serve(9)
    assert model_registry.load() == MODEL_VERSIONS[3]


@pytest.mark.parametrize(
    "intercept, weights", [(0.0, (1.0,) * 14), (math.nan, (1.0,) * 15)]
)
def test_model_rejects_wrong_weight_count_or_nan_intercept(intercept, weights):
    with pytest.raises(ValueError):
        LinearModel(intercept, weights)


def test_log_run_appends_and_stores_undefined_metrics_as_nan(spark, tmp_path):
    path = str(tmp_path / "metrics")
    log_run(spark, path, "first", "train", {"ROC-train": 0.75, "ROC-test": None})
    log_run(spark, path, "second", "validate", {"ROC-latest": 0.5})
    entries = sorted(read_metrics(spark, path).collect())
    assert [entry[:4] for entry in entries] == [
        (1, "first", "train", "ROC-train"),
        (2, "first", "train", "ROC-test"),
        (3, "second", "validate", "ROC-latest"),
    ]
    values = [entry.metric_value for entry in entries]
    assert values == pytest.approx([0.75, math.nan, 0.5], nan_ok=True)

"""Train fraud models with MLlib, falling back to `newton` when features have extreme outliers."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import metrics
from txrisk.model import LinearModel
from txrisk.operators import newton
from txrisk.operators.scoring import filter_labeled_scorable
from txrisk.schemas import FEATURES
from txrisk.settings import FEATURE_WINDOWS
from txrisk.sources.literals import create_small_dataframe

MAX_ITERATIONS = 300

# The optimizer runs a Spark job per iteration, so scheduling overhead dominates smaller tasks.
MIN_TASK_ROWS = 25_000

# MLlib scales each feature by its standard deviation, so a single value this many times the
# typical magnitude starts to compress the remaining values too much for the fit to use them.
OUTLIER_RATIO = 1e4

# An optimizer input: a weighted sum of features, as {feature name: coefficient}.
LinearCombination = Mapping[str, float]


def _build_contrasts() -> dict[str, LinearCombination]:
    """Build a contrast between each windowed feature and its next wider window, if any."""
    contrasts = {}
    for narrow, wide in pairwise(FEATURE_WINDOWS.days):
        for count in ("customer_id_nb_tx", "terminal_id_nb_tx"):
            contrasts[f"{count}_{narrow}"] = {
                f"{count}_{narrow}": wide,
                f"{count}_{wide}": -narrow,
            }
        for mean in ("customer_id_avg_amount", "terminal_id_risk"):
            contrasts[f"{mean}_{narrow}"] = {
                f"{mean}_{narrow}": 1,
                f"{mean}_{wide}": -1,
            }
    return contrasts


_IDENTITY_INPUTS: dict[str, LinearCombination] = {name: {name: 1} for name in FEATURES}
_CONTRASTS = _build_contrasts()


@dataclass(frozen=True)
class TrainingSet:
    """Labeled, scorable rows and their statistics, computed in one scan and reused across fits."""

    rows: DataFrame
    frauds: int
    genuine: int
    ranges: Mapping[str, tuple[float, float]]
    usual_sizes: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        df = filter_labeled_scorable(df).select(*FEATURES, "tx_fraud")
        input_exprs = [
            _linear_combination_sql(terms)
            for terms in (*_IDENTITY_INPUTS.values(), *_CONTRASTS.values())
        ]
        min_max_sql = ", ".join(f"array(min({sql}), max({sql}))" for sql in input_exprs)
        geometric_means_sql = ", ".join(
            f"exp(avg(ln(abs(double({name})))))" for name in FEATURES
        )
        agg_exprs = [
            F.expr(f"array({sql})") for sql in (min_max_sql, geometric_means_sql)
        ]
        frauds, genuine, ranges, magnitudes = df.agg(
            *metrics.class_counts(), *agg_exprs
        ).first()
        ranges = dict(zip(input_exprs, map(tuple, ranges)))
        return cls(df, frauds, genuine, ranges, dict(zip(FEATURES, magnitudes)))

    @property
    def size(self) -> int:
        return self.frauds + self.genuine

    @property
    def has_both_classes(self) -> bool:
        return self.frauds > 0 and self.genuine > 0

    def spread(self, terms: LinearCombination) -> float:
        min_value, max_value = self.ranges[_linear_combination_sql(terms)]
        return max_value - min_value

    def is_wild(self, name: str) -> bool:
        max_abs = max(
            map(abs, self.ranges[_linear_combination_sql(_IDENTITY_INPUTS[name])])
        )
        return max_abs > OUTLIER_RATIO * self.usual_sizes[name]


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic regression, as an MLlib pipeline and as weights on unscaled features."""

    stages: PipelineModel
    model: LinearModel
    objective: float


def fit_logistic(
    training_set: TrainingSet,
    features: Sequence[str] = FEATURES,
    penalty: float = 0.0,
    balanced: bool = False,
) -> LogisticFit | None:
    """Fit a logistic regression with an intercept, or return None if either class is missing.

    `penalty` is the L2 regularization strength on the standardized weights, and `balanced` gives
    both classes the same total weight. Constant features and those not in `features` get weight 0.
    """
    if not training_set.has_both_classes:
        return None
    varying_features = [
        name for name in features if training_set.spread(_IDENTITY_INPUTS[name]) > 0
    ]
    # The L2 penalty is defined on MLlib's scale, so a regularized fit is correct despite outliers.
    if penalty == 0 and any(map(training_set.is_wild, varying_features)):
        return _fit_by_newton(training_set, varying_features, balanced)
    inputs = _build_optimizer_inputs(
        training_set, varying_features, decorrelate=penalty == 0
    )
    input_cols = [f"input_{i}" for i in range(len(inputs))]
    select_sql = ", ".join(
        f"{_linear_combination_sql(terms)} AS {name}"
        for terms, name in zip(inputs, input_cols)
    )

    train_df = training_set.rows.coalesce(1 + training_set.size // MIN_TASK_ROWS)
    regression = LogisticRegression(
        labelCol="tx_fraud", regParam=penalty, maxIter=MAX_ITERATIONS
    )
    if balanced:
        class_size = F.when(metrics.is_fraud(), training_set.frauds).otherwise(
            training_set.genuine
        )
        train_df = train_df.withColumn(
            "class_weight", training_set.size / 2 / class_size
        )
        regression.setWeightCol("class_weight")
    projection = SQLTransformer(statement=f"SELECT *, {select_sql} FROM __THIS__")
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    pipeline_model = Pipeline(stages=[projection, assembler, regression]).fit(train_df)

    lr_model = pipeline_model.stages[-1]
    weights = dict.fromkeys(FEATURES, 0.0)
    for terms, coefficient in zip(inputs, lr_model.coefficients.toArray().tolist()):
        for name, factor in terms.items():
            weights[name] += factor * coefficient
    model = LinearModel(lr_model.intercept, tuple(weights.values()))
    return LogisticFit(pipeline_model, model, lr_model.summary.objectiveHistory[-1])


def fit_forest(
    training_set: TrainingSet, num_trees: int = 32, max_depth: int = 7, seed: int = 0
) -> PipelineModel | None:
    """Fit a random forest, or return None if either class is missing."""
    if not training_set.has_both_classes:
        return None
    forest = RandomForestClassifier(
        labelCol="tx_fraud",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        impurity="entropy",
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, forest]).fit(training_set.rows)


def extract_linear_model(
    spark: SparkSession, pipeline_model: PipelineModel
) -> LinearModel | None:
    """Extract the weights on unscaled features from a pipeline ending in a logistic regression.

    Weights are derived from the margins of a few probe rows, so the pipeline may select, reorder,
    scale and linearly combine features. An extra row checks linearity. Return None if that check
    fails or the last stage is not a logistic regression.
    """
    if not isinstance(pipeline_model.stages[-1], LogisticRegressionModel):
        return None
    step, indices = 2.0**20, range(len(FEATURES))
    origin = [0.0 for _ in indices]
    test_point = [index + 1.5 for index in indices]
    probes = [
        origin,
        test_point,
        *[[step * (i == index) for i in indices] for index in indices],
    ]
    schema = ", ".join(["probe int", *[f"{name} double" for name in FEATURES]])
    probe_df = create_small_dataframe(
        spark, [(i, *probe) for i, probe in enumerate(probes)], schema
    )
    margin = vector_to_array(F.col(pipeline_model.stages[-1].getRawPredictionCol()))[1]
    scored_rows = sorted(
        pipeline_model.transform(probe_df).select("probe", margin).collect()
    )

    intercept, test_margin, *step_margins = [value for _, value in scored_rows]
    weights = tuple((value - intercept) / step for value in step_margins)
    expected = intercept + math.fsum(
        weight * value for weight, value in zip(weights, test_point)
    )
    is_linear = math.isclose(test_margin, expected, rel_tol=1e-9, abs_tol=1e-9)
    return LinearModel(intercept, weights) if is_linear else None


def _fit_by_newton(
    training_set: TrainingSet, varying_features: Sequence[str], balanced: bool
) -> LogisticFit:
    normalizers = (
        (2 * training_set.genuine, 2 * training_set.frauds)
        if balanced
        else (training_set.size,) * 2
    )
    intercept, weights, loss = newton.fit_weights(
        training_set.rows, varying_features, [1 / n for n in normalizers]
    )
    model = LinearModel(intercept, tuple(weights.get(name, 0.0) for name in FEATURES))
    return LogisticFit(
        _to_pipeline_model(training_set.rows.sparkSession, model), model, loss
    )


def _to_pipeline_model(spark: SparkSession, model: LinearModel) -> PipelineModel:
    """Wrap `model` in an MLlib pipeline, using bounds to fix the regression at the identity."""
    one = Matrices.dense(1, 1, [1.0])
    zero = Vectors.dense([0.0])
    identity_regression = LogisticRegression(
        labelCol="tx_fraud",
        lowerBoundsOnCoefficients=one,
        upperBoundsOnCoefficients=one,
        lowerBoundsOnIntercepts=zero,
        upperBoundsOnIntercepts=zero,
    )
    assembler = VectorAssembler(inputCols=["input_0"], outputCol="features")
    dummy_df = create_small_dataframe(
        spark, [(-1.0, 0), (0.0, 0), (1.0, 1)], "input_0 double, tx_fraud int"
    )
    pipeline_model = Pipeline(stages=[assembler, identity_regression]).fit(dummy_df)
    margin_sql = f"{model.intercept}D + {_linear_combination_sql(dict(zip(FEATURES, model.weights)))}"
    projection = SQLTransformer(
        statement=f"SELECT *, {margin_sql} AS input_0 FROM __THIS__"
    )
    return PipelineModel([projection, *pipeline_model.stages])


def _build_optimizer_inputs(
    training_set: TrainingSet, varying_features: Sequence[str], decorrelate: bool
) -> list[LinearCombination]:
    """Build scaled, optionally decorrelated optimizer inputs from the non-constant features.

    The windows of a feature are so strongly correlated that fitting them directly does not
    converge within 100 passes over the data. Their contrasts span the same model space and take
    about 20. The L2 penalty is defined on the original features' weights, so regularized fits
    cannot use contrasts.
    """
    inputs = []
    for name in varying_features:
        contrast = _CONTRASTS.get(name)
        has_contrast = (
            decorrelate and contrast and set(contrast) <= set(varying_features)
        )
        # A contrast that is only rounding error would get a huge weight, so use the raw feature.
        use_contrast = (
            has_contrast
            and training_set.spread(contrast) > 1e-9 * training_set.usual_sizes[name]
        )
        inputs.append(contrast if use_contrast else _IDENTITY_INPUTS[name])
    # Scale each input to unit range so its variance cannot overflow, even with extreme outliers.
    scaled_inputs = [
        {name: f / training_set.spread(terms) for name, f in terms.items()}
        for terms in inputs
    ]
    # MLlib requires at least one input, even for an intercept-only model.
    return scaled_inputs or [{FEATURES[0]: 0}]


def _linear_combination_sql(terms: LinearCombination) -> str:
    return " + ".join(f"{factor}D * {name}" for name, factor in terms.items())

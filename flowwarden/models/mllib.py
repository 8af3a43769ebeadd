"""MLlib-based learners: the linear baseline and a wrapper for any other probabilistic classifier."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar
from uuid import uuid4

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.literals import double_array, sql_name
from flowwarden.models.learners import (
    STAGE_PROBABILITIES,
    Route,
    Target,
    require_training_rows,
)
from flowwarden.models.softmax_training import MAX_COEFFICIENTS, fit_softmax
from flowwarden.operators.reshape import with_pushdown_barrier, create_small_dataframe
from flowwarden.session import spread
from flowwarden.storage import DraftVersion, Version

# Features are clipped to this magnitude: far above any standardised value, but weighted sums stay finite.
FEATURE_LIMIT = 1e100
_MIN_ROWS_PER_TASK = 30_000


@dataclass(frozen=True)
class MllibModels:
    """One fitted MLlib classifier per stage."""

    kind: ClassVar[str] = "mllib"

    spark: SparkSession
    features: list[str]
    classes: dict[str, list[str]]
    models: list[Model]
    feature_limit: float = FEATURE_LIMIT

    def with_probabilities(
        self, flows: DataFrame, route: Route | None = None
    ) -> DataFrame:
        """Add ``stage_probabilities``. Every stage is scored, regardless of ``route``."""
        scored_df = flows.withColumn(
            "_features",
            array_to_vector(_clip_features(self.features, self.feature_limit)),
        )
        output_cols = [f"_stage_{stage_no}" for stage_no in range(len(self.models))]
        for model, output_col in zip(self.models, output_cols):
            params = {
                model.featuresCol: "_features",
                model.probabilityCol: output_col,
                model.rawPredictionCol: "",
                model.predictionCol: "",
            }
            scored_df = model.transform(scored_df, params)
        probabilities = with_pushdown_barrier(
            F.concat(*(vector_to_array(F.col(name)) for name in output_cols))
        )
        return scored_df.withColumn(STAGE_PROBABILITIES, probabilities).drop(
            "_features", *output_cols
        )

    def coefficients(self) -> DataFrame:
        """Return ``(stage, label, term, coefficient)`` for linear models, with intercepts centred to sum to 0."""
        rows = []
        for (stage, classes), model in zip(self.classes.items(), self.models):
            intercepts = model.interceptVector.toArray()
            intercepts = (intercepts - intercepts.mean()).tolist()
            coefficient_matrix = model.coefficientMatrix.toArray().tolist()
            for label, intercept, weights in zip(
                classes, intercepts, coefficient_matrix
            ):
                terms = zip(["intercept", *self.features], [intercept, *weights])
                rows += [(stage, label, term, value) for term, value in terms]
        schema = "stage string, label string, term string, coefficient double"
        return create_small_dataframe(self.spark, rows, schema)

    def explanations(self) -> dict[str, DataFrame]:
        """Return the coefficients table, keyed by name, if all models are linear."""
        is_linear = all(
            isinstance(model, LogisticRegressionModel) for model in self.models
        )
        return {"coefficients": self.coefficients()} if is_linear else {}

    def save(self, draft: DraftVersion) -> dict:
        """Write the models to ``draft`` in MLlib's format."""
        PipelineModel(self.models).save(f"{draft.path}/mllib")
        return {
            "features": self.features,
            "classes": self.classes,
            "feature_limit": self.feature_limit,
        }

    @classmethod
    def load(cls, version: Version, saved: dict) -> MllibModels:
        """Load saved models."""
        return cls(
            version.spark,
            models=PipelineModel.load(f"{version.path}/mllib").stages,
            **saved,
        )


@dataclass(frozen=True)
class MllibLearner:
    """Wraps any MLlib probabilistic classifier that supports sample weights, fitting one copy per stage."""

    estimator: Estimator
    feature_limit: float = FEATURE_LIMIT

    def settings(self) -> dict:
        """Return the estimator's parameters."""
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return {
            "learner": type(self.estimator).__name__,
            "feature_limit": self.feature_limit,
            **params,
        }

    def fit(
        self, train: DataFrame, targets: Mapping[str, Target], features: Sequence[str]
    ) -> MllibModels:
        """Fit one model per target."""
        return _fit_stages(
            train,
            targets,
            features,
            self.feature_limit,
            lambda *args: _fit_estimator(self.estimator.copy(), *args),
        )


@dataclass(frozen=True)
class SoftmaxRegression:
    """Class-weighted multinomial logistic regression with L2 regularisation.

    Minimises ``loss_weight`` times the summed weighted log loss, plus half the sum of squared
    coefficients. Intercepts are not penalised. Features are clipped to ``feature_limit`` in magnitude.
    Uses Newton's method, falling back to MLlib's L-BFGS if there are too many coefficients. Both solvers
    stop when the relative improvement in the objective is below ``tolerance``, and produce an MLlib model.
    """

    loss_weight: float = 2.0
    max_iterations: int = 1000
    tolerance: float = 1e-4
    feature_limit: float = FEATURE_LIMIT

    def settings(self) -> dict:
        """Return the hyperparameters."""
        return {"learner": "softmax_regression", **asdict(self)}

    def fit(
        self, train: DataFrame, targets: Mapping[str, Target], features: Sequence[str]
    ) -> MllibModels:
        """Fit one model per target."""

        def fit_stage(examples_df: DataFrame, target: Target) -> Model:
            n_classes = len(target.classes)
            l2_penalty = 1 / self.loss_weight
            if n_classes * (len(features) + 1) > MAX_COEFFICIENTS:
                return _fit_estimator(self._estimator(target), examples_df, target)
            weights = fit_softmax(
                examples_df,
                n_classes,
                len(features),
                l2_penalty,
                self.max_iterations,
                self.tolerance,
            )
            return _build_logistic_model(weights)

        return _fit_stages(train, targets, features, self.feature_limit, fit_stage)

    def _estimator(self, target: Target) -> LogisticRegression:
        # MLlib scales regularisation relative to the mean loss, and balanced weights sum to the row count.
        return LogisticRegression(
            family="multinomial",
            regParam=1 / (self.loss_weight * target.n_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )


def _fit_stages(
    train: DataFrame,
    targets: Mapping[str, Target],
    features: Sequence[str],
    feature_limit: float,
    fit_stage: Callable[[DataFrame, Target], Model],
) -> MllibModels:
    def fit_target(target: Target) -> Model:
        examples_df = spread(train.filter(target.column.isNotNull())).select(
            _clip_features(features, feature_limit).alias("values"),
            target.code.cast("int").alias("code"),
            F.get(double_array(target.class_weights), target.code).alias(
                "class_weight"
            ),
        )
        # Every iteration runs a Spark job, so scheduling overhead dominates if the partitions are tiny.
        n_partitions = target.n_rows // _MIN_ROWS_PER_TASK + 2
        if n_partitions < train.sparkSession.sparkContext.defaultParallelism:
            examples_df = examples_df.repartition(n_partitions)
        return fit_stage(examples_df, target)

    require_training_rows(targets)
    classes = {stage: target.classes for stage, target in targets.items()}
    models = list(map(fit_target, targets.values()))
    return MllibModels(
        train.sparkSession, list(features), classes, models, feature_limit
    )


def _fit_estimator(
    estimator: Estimator, examples_df: DataFrame, target: Target
) -> Model:
    # Declare the number of classes in the column metadata so that MLlib does not scan the data to infer it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(target.classes)}}
    label_col = F.col("code").cast("double").alias("code", metadata=label_metadata)
    vectors_df = examples_df.select(
        array_to_vector("values").alias("features"), label_col, "class_weight"
    )
    return (
        estimator.setFeaturesCol("features")
        .setLabelCol("code")
        .setWeightCol("class_weight")
        .fit(vectors_df)
    )


def _build_logistic_model(weights: np.ndarray) -> LogisticRegressionModel:
    """Build an MLlib model from per-class intercepts and coefficients. The constructor exists only in the JVM."""
    coefficients = weights[:, 1:]
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"softmax_{uuid4().hex}",
        DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True),
        DenseVector(weights[:, 0].copy()),
        len(weights),
        True,
    )
    return LogisticRegressionModel(java_model)


def _clip_features(features: Sequence[str], limit: float) -> Column:
    clipped_exprs = (
        f"double(least(greatest({sql_name(name)}, -{limit}), {limit}))"
        for name in features
    )
    return F.expr(f"array({', '.join(clipped_exprs)})")

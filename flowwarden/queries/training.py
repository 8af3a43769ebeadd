"""Queries that train models on the cleaned sample and apply them.

Each query is self-contained: it runs in a new scratch workspace and trains the models it needs. To
persist a model, call :func:`flowwarden.plans.training.train_model` with your own workspace.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.models import inspection
from flowwarden.models.classifiers import FLAT_STAGE, FlatClassifier, Stages
from flowwarden.models.forest_training import RandomForest
from flowwarden.models.learners import Learner, Route, compute_target_stats
from flowwarden.models.mllib import SoftmaxRegression
from flowwarden.models.store import SavedModel
from flowwarden.operators import evaluation
from flowwarden.operators.diagnostics import gate_prediction
from flowwarden.operators.labels import (
    FAMILY_STAGE,
    GATE_STAGE,
    filter_attack_flows,
    collect_class_counts,
    stage_targets,
)
from flowwarden.operators.preprocessing import Preprocessor
from flowwarden.operators.profiling import SkewThresholds
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.operators.sampling import split_stratified
from flowwarden.plans import scoring, selection
from flowwarden.plans.preprocess import (
    preprocess_with_holdout,
    prepare_training_flows,
    nullify_unknown_labels,
)
from flowwarden.plans.retrain import BASELINES
from flowwarden.plans.training import (
    PREDICTIONS_TABLE,
    MODEL_CONFIGS,
    SERVED_MODEL,
    ModelConfig,
    prepare_training,
    train_model,
)
from flowwarden.plans.workspace import Workspace
from flowwarden.queries.sampling import QUICK_FIT_FRACTION
from flowwarden.schema import ATTACK, FEATURES
from flowwarden.session import run_concurrently, scratch_folder, spread
from flowwarden.sources.metric_files import read_metric_folder, parse_saved_metrics
from flowwarden.sources.tables import read_sample, read_table, read_taxonomy
from flowwarden.storage import VersionedOutput
from flowwarden.taxonomy import Taxonomy

CONVERGED_REGRESSION = SoftmaxRegression(max_iterations=5000, tolerance=1e-5)
CANDIDATES = {
    "linear": selection.Candidate(MODEL_CONFIGS["logistic_regression"]),
    "linear_alt": selection.Candidate(
        MODEL_CONFIGS["logistic_regression"].with_settings(
            loss_weight=0.2, max_iterations=100
        ),
        gates=SkewThresholds(skewness_above=3.0, excluded=("rate",)),
    ),
    "forest": selection.Candidate(MODEL_CONFIGS["random_forest"]),
    "forest_alt": selection.Candidate(
        MODEL_CONFIGS["random_forest"].with_settings(min_leaf_rows=20, seed=7),
        fill="mean",
    ),
}


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the linear baseline, and return its holdout predictions."""
    model = _train(spark, data_dir, "logistic_regression")
    return _read_predictions(model, "prediction", "confidence")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the flat random forest, and return its holdout predictions."""
    return _read_predictions(
        _train(spark, data_dir, "random_forest"), "prediction", "confidence"
    )


def train_forest_on_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on a stratified 15% of the training rows and return its holdout predictions."""
    config = replace(MODEL_CONFIGS["random_forest"], train_fraction=QUICK_FIT_FRACTION)
    model = _train(spark, data_dir, "quick_forest", config)
    train_rows = (
        F.lit(model.version.manifest["train_rows"]).cast("bigint").alias("train_rows")
    )
    return _read_predictions(model, train_rows, "prediction", "confidence")


def train_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a binary gate plus one forest for all attacks, and return the predictions."""
    return _read_predictions(
        _train(spark, data_dir, "two_stage"), "p_attack", "prediction"
    )


def train_three_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the hierarchical model (gate, family, class), and return its predictions."""
    return _read_predictions(
        _train(spark, data_dir, "three_stage"), "p_attack", "family", "prediction"
    )


def train_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only the first stage and predict whether each holdout flow is an attack."""
    context = _TrainingContext.of(spark, data_dir)
    stages = context.fit_stages(GATE_STAGE)
    p_attack = stages.probability(GATE_STAGE, ATTACK)
    return stages.score(context.held_out()).select(
        "flow_id",
        "split",
        p_attack.alias("p_attack"),
        gate_prediction(p_attack).alias("prediction"),
    )


def train_family_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only the second stage and predict the family of each holdout attack."""
    context = _TrainingContext.of(spark, data_dir)
    stages = context.fit_stages(FAMILY_STAGE)
    prediction = stages.answer(FAMILY_STAGE)
    return stages.score(
        filter_attack_flows(context.held_out(), context.taxonomy)
    ).select(
        "flow_id",
        "split",
        F.col("family").alias("true_family"),
        prediction["prediction"].alias("predicted_family"),
        prediction["confidence"].alias("confidence"),
    )


def train_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train only the third stage and classify each holdout attack with the forest for its true family."""
    context = _TrainingContext.of(spark, data_dir)
    families = context.taxonomy.attack_families
    stages = context.fit_stages(*families)
    prediction = F.lit(None).cast("struct<prediction: string, confidence: double>")
    for family in families:
        prediction = F.when(F.col("family") == family, stages.answer(family)).otherwise(
            prediction
        )
    scored_df = stages.score(
        filter_attack_flows(context.held_out(), context.taxonomy),
        Route(families, F.col("family")),
    )
    return scored_df.withColumn("answer", prediction).select(
        "flow_id", "split", "family", "answer.*"
    )


def out_of_bag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forest's out-of-bag accuracy with its holdout accuracy."""
    context = _TrainingContext.of(spark, data_dir)
    target_columns = {FLAT_STAGE: F.col("label"), **stage_targets(context.taxonomy)}
    target_stats = {
        stage: stats
        for stage, stats in compute_target_stats(context.train, target_columns).items()
        if len(stats.classes) >= (2 if stage in context.taxonomy.attack_families else 1)
    }
    forests = context.learner.fit(context.train, target_stats, FEATURES)
    return inspection.out_of_bag_report(
        forests, target_columns, spread(context.train), context.held_out()
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by Gini importance in the flat random forest."""
    context = _TrainingContext.of(spark, data_dir)
    forests = context.learner.fit(
        context.train,
        compute_target_stats(context.train, {FLAT_STAGE: F.col("label")}),
        FEATURES,
    )
    return forests.feature_importances().drop("stage")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the drop in the flat random forest's validation score when each is permuted."""
    context = _TrainingContext.of(spark, data_dir)
    forest = FlatClassifier.fit(context.train, context.learner)
    validation_df = context.held_out().filter(F.col("split") == "val")
    return inspection.permutation_importances(forest, validation_df, FEATURES)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model to convergence and return its intercepts and coefficients."""
    train_df = _TrainingContext.of(spark, data_dir, CONVERGED_REGRESSION).train
    target_stats = compute_target_stats(train_df, {FLAT_STAGE: F.col("label")})
    return (
        CONVERGED_REGRESSION.fit(train_df, target_stats, FEATURES)
        .coefficients()
        .drop("stage")
    )


def most_missed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest end to end from the raw sample and rank classes by validation F1, lowest first."""
    cleaned_df = prepare_training_flows(
        read_sample(spark, data_dir), read_taxonomy(spark, data_dir)
    )
    flows_df = split_stratified(cleaned_df)
    train_df, validation_df = (
        flows_df.filter(F.col("split") == split) for split in ("train", "val")
    )
    preprocessor, sample_df, learner = prepare_training(
        train_df, MODEL_CONFIGS["random_forest"]
    )
    forest = FlatClassifier.fit(sample_df, learner)
    confusion_df = evaluation.confusion_counts(
        forest.decide(preprocessor.transform(spread(validation_df)))
    )
    return evaluation.with_f1_rank(
        evaluation.known_class_metrics(
            confusion_df, list(collect_class_counts(cleaned_df))
        )
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four candidate configurations on the validation split and report the best one's test score."""
    sample_df = read_sample(spark, data_dir)
    holdout_df = read_table(spark, data_dir, "holdout_flows")
    workspace = Workspace.scratch(spark)
    taxonomy = read_taxonomy(spark, data_dir)
    manifest = selection.select_model(
        sample_df, holdout_df, workspace, CANDIDATES, taxonomy
    ).manifest

    def build_candidate_row(name: str, report: dict) -> tuple:
        feature_params = Preprocessor.from_dict(report["preprocessor"]).parameters
        macro_f1 = {entry["split"]: entry["macro_f1"] for entry in report["metrics"]}
        return (
            name,
            report["train_rows"],
            sum(params.is_skewed for params in feature_params),
            feature_params[FEATURES.index("rate")].fill_value,
            report["out_of_bag_accuracy"].get(FLAT_STAGE),
            macro_f1.get("val"),
            name == manifest["selected"],
            macro_f1.get("test"),
        )

    schema = (
        "candidate string, train_rows bigint, n_skewed int, rate_fill double, oob_accuracy double, "
        "val_macro_f1 double, selected boolean, test_macro_f1 double"
    )
    return create_small_dataframe(
        spark,
        (build_candidate_row(*item) for item in manifest["candidates"].items()),
        schema,
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each baseline's saved metrics with those recomputed after reloading it from storage."""
    taxonomy = read_taxonomy(spark, data_dir)
    workspace = _build_preprocessed_workspace(spark, data_dir, taxonomy)
    holdout_df = nullify_unknown_labels(
        spread(read_table(spark, data_dir, "holdout_flows")), taxonomy
    )
    join_keys = ["model_name", "split"]

    def train_and_rescore(name: str) -> DataFrame:
        train_model(workspace, name, BASELINES[name], taxonomy)
        loaded_model = workspace.models.load(name)
        predictions_df = loaded_model.predict(
            holdout_df.filter(F.col("label").isNotNull())
        )
        metadata_columns = {
            "model_name": F.lit(name),
            "n_classes": F.lit(len(loaded_model.classifier.classes)),
        }
        return evaluation.confusion_counts(predictions_df, ["split"]).withColumns(
            metadata_columns
        )

    per_model_dfs = run_concurrently(
        spark, (partial(train_and_rescore, name) for name in BASELINES)
    )
    confusion_df = reduce(DataFrame.union, per_model_dfs)
    saved_metrics_df = parse_saved_metrics(
        read_metric_folder(spark, workspace.models.metrics_folder)
    )
    return (
        evaluation.overall_metrics(confusion_df, [*join_keys, "n_classes"])
        .select(*join_keys, "n_rows", "n_classes", "accuracy", "macro_f1")
        .join(
            saved_metrics_df.selectExpr(
                *join_keys, "accuracy saved_accuracy", "macro_f1 saved_macro_f1"
            ),
            join_keys,
            "left",
        )
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record of the accepted requests with the saved hierarchical model."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    output = VersionedOutput(spark, scratch_folder(spark, "answers"))
    output_version = scoring.answer_requests(
        requests_df, served_model(spark, data_dir), output
    )
    return output_version.table(scoring.RESPONSES_TABLE).drop("probabilities")


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw flow in the live table with the saved hierarchical model, as a batch backfill."""
    flows_df = read_table(spark, data_dir, "live_flows").selectExpr(
        "flow_id", *FEATURES
    )
    output = VersionedOutput(spark, scratch_folder(spark, "answers"))
    output_version = scoring.classify_flows(
        flows_df, served_model(spark, data_dir), output
    )
    return output_version.table(scoring.RESPONSES_TABLE).drop("probabilities")


def served_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """Train the three-stage model on the sample, save it and reload it by name."""
    config = MODEL_CONFIGS[SERVED_MODEL]
    store = Workspace.scratch(spark).models
    context = _TrainingContext.of(spark, data_dir, config.learner)
    classifier = replace(config, learner=context.learner).fit(
        context.train, context.taxonomy
    )
    store.save(
        SERVED_MODEL, context.preprocessor, classifier, settings=config.settings()
    )
    return store.load(SERVED_MODEL)


@dataclass(frozen=True)
class _TrainingContext:
    """Preprocessed training data for queries that inspect a model without persisting the splits."""

    data_dir: str
    taxonomy: Taxonomy
    preprocessor: Preprocessor
    train: DataFrame
    learner: Learner

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, learner: Learner | None = None
    ) -> _TrainingContext:
        taxonomy = read_taxonomy(spark, data_dir)
        cleaned_df = prepare_training_flows(read_sample(spark, data_dir), taxonomy)
        config = replace(MODEL_CONFIGS[SERVED_MODEL], learner=learner or RandomForest())
        return cls(data_dir, taxonomy, *prepare_training(cleaned_df, config))

    def held_out(self) -> DataFrame:
        raw_df = spread(
            read_table(self.train.sparkSession, self.data_dir, "holdout_flows")
        )
        return self.preprocessor.transform(
            nullify_unknown_labels(raw_df, self.taxonomy)
        )

    def fit_stages(self, *stage_names: str) -> Stages:
        target_columns = stage_targets(self.taxonomy)
        return Stages.fit(
            self.train,
            {name: target_columns[name] for name in stage_names},
            self.learner,
        )


def _build_preprocessed_workspace(
    spark: SparkSession, data_dir: str, taxonomy: Taxonomy
) -> Workspace:
    workspace = Workspace.scratch(spark)
    holdout_df = read_table(spark, data_dir, "holdout_flows")
    preprocess_with_holdout(
        read_sample(spark, data_dir), holdout_df, workspace, taxonomy
    )
    return workspace


def _train(
    spark: SparkSession, data_dir: str, name: str, config: ModelConfig | None = None
) -> SavedModel:
    taxonomy = read_taxonomy(spark, data_dir)
    workspace = _build_preprocessed_workspace(spark, data_dir, taxonomy)
    return train_model(workspace, name, config or MODEL_CONFIGS[name], taxonomy)


def _read_predictions(model: SavedModel, *columns: Column | str) -> DataFrame:
    return model.version.table(PREDICTIONS_TABLE).select("flow_id", "split", *columns)

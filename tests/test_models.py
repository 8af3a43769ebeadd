"""Tests for learners and classifiers on small synthetic datasets with a known structure."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from flowwarden.errors import InvalidInputError, MissingInputError
from flowwarden.models import inspection, trees
from flowwarden.models.classifiers import FLAT_STAGE, FlatClassifier, StagedClassifier
from flowwarden.models.forest_tasks import TOP_SUBTREE
from flowwarden.models.forest_training import RandomForest
from flowwarden.models.forests import BROADCAST_LIMIT_SETTING
from flowwarden.models.mllib import MllibLearner, SoftmaxRegression
from flowwarden.operators import decisions
from flowwarden.operators.preprocessing import FeatureParameters, Preprocessor
from flowwarden.operators.reshape import create_small_dataframe
from flowwarden.plans.preprocess import TrainingData
from flowwarden.plans.workspace import Workspace
from flowwarden.queries.training import CONVERGED_REGRESSION
from flowwarden.schema import BENIGN
from flowwarden.storage import DraftVersion
from flowwarden.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from tests import plain
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows, setting

FEATURE_NAMES = ["x", "y", "noise", "zero"]
CLUSTER_CENTRES = {BENIGN: (0, 0), "flood": (4, 0), "scan": (0, 4), "probe": (4, 4)}
TAXONOMY = Taxonomy.from_families(
    {"Recon": ["scan", "probe"], "DoS": ["flood"], "Web": ["XSS"]}
)
FOREST = RandomForest(n_trees=12)
IDENTITY_PREPROCESSOR = Preprocessor(
    tuple(
        FeatureParameters(n, False, False, 0.0, None, 0.0, 1.0) for n in FEATURE_NAMES
    )
)


def make_clusters_df(spark, seed, n_rows):
    """Generate overlapping, imbalanced classes. A third of the rows have identical features."""
    rng = np.random.default_rng(seed)
    rows = [
        (
            (flow_id, *rng.normal([*CLUSTER_CENTRES[label], 0]).tolist(), 0.0, label)
            if flow_id % 3
            else (flow_id, 5.0, 0.0, 0.0, 0.0, "flood")
        )
        for flow_id, label in enumerate(
            rng.choice(list(CLUSTER_CENTRES), n_rows, p=[0.5, 0.25, 0.15, 0.1])
        )
    ]
    schema = (
        "flow_id bigint, x double, y double, noise double, zero double, label string"
    )
    return create_small_dataframe(spark, rows, schema)


def accuracy(predictions_df):
    return predictions_df.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("int"))
    ).first()[0]


@pytest.fixture(scope="module")
def train(spark):
    return make_clusters_df(spark, 1, 900)


@pytest.fixture(scope="module")
def fresh(spark):
    return make_clusters_df(spark, 2, 600)


@pytest.fixture(scope="module")
def flat(train):
    return FlatClassifier.fit(train, FOREST, FEATURE_NAMES)


@pytest.fixture(scope="module")
def branched(train):
    """Train the same forest as ``flat`` via the large-data code path: many subtrees, in two batches."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("flowwarden.models.forest_training._BRANCHES_PER_WAVE", 42)
        return FlatClassifier.fit(
            train.repartition(3), replace(FOREST, branch_rows=150), FEATURE_NAMES
        )


@pytest.fixture(scope="module")
def staged(train):
    return StagedClassifier.fit(train, FOREST, TAXONOMY, 0.2, FEATURE_NAMES)


@pytest.fixture(scope="module")
def linear(train):
    return FlatClassifier.fit(train, CONVERGED_REGRESSION, FEATURE_NAMES)


def test_forest_accuracy_is_comparable_to_mllib(flat, train, fresh):
    mllib_forest = RandomForestClassifier(
        numTrees=12, maxDepth=12, minInstancesPerNode=5, seed=1
    )
    mllib_accuracy = accuracy(
        FlatClassifier.fit(train, MllibLearner(mllib_forest), FEATURE_NAMES).predict(
            fresh
        )
    )
    assert accuracy(flat.predict(fresh)) >= mllib_accuracy - 0.015 > 0.9


def test_forest_is_independent_of_partitioning(flat, branched, fresh):
    assert branched.stages.models.parts.count() > 4 * FOREST.n_trees
    assert collect_sorted_rows(branched.predict(fresh)) == collect_sorted_rows(
        flat.predict(fresh)
    )
    importances = collect_sorted_rows(flat.stages.models.feature_importances())
    assert_rows(branched.stages.models.feature_importances(), importances)


def test_forest_over_broadcast_limit_scores_identically_without_shuffle(
    spark, branched, train
):
    forests = branched.stages.models
    scorers = (forests.with_probabilities, forests.with_out_of_bag_probabilities)
    broadcast_scores = [collect_sorted_rows(scorer(train)) for scorer in scorers]
    with setting(spark, BROADCAST_LIMIT_SETTING, "100"):
        assert [
            collect_sorted_rows(scorer(train)) for scorer in scorers
        ] == broadcast_scores
        assert "Exchange" not in get_physical_plan(forests.with_probabilities(train))


def test_histogram_phase_does_not_change_staged_model_scores(project):
    data = TrainingData.open(project)
    baseline_model, histogram_model = (
        StagedClassifier.fit(
            data.train, RandomForest(n_trees=2, branch_rows=n_rows), DEFAULT_TAXONOMY
        )
        for n_rows in (100_000, 5000)
    )
    assert (
        histogram_model.stages.models.parts.count()
        > baseline_model.stages.models.parts.count()
    )
    expected, actual = (
        collect_sorted_rows(model.serve(data.held_out).select("flow_id", "confidence"))
        for model in (baseline_model, histogram_model)
    )
    assert expected == actual


def test_routing_skips_unreached_stages(staged, fresh):
    columns = ["flow_id", "p_attack", "family", "prediction"]
    all_stages_df = decisions.with_routed_prediction(
        staged.with_stage_scores(fresh), staged.threshold
    )
    assert collect_sorted_rows(
        staged.predict(fresh).select(*columns)
    ) == collect_sorted_rows(all_stages_df.select(*columns))
    for row in staged.predict(fresh).collect():
        (recon,) = (family for family in row.families if family.family == "Recon")
        assert any(entry.p for entry in recon.classes) == (row.family == "Recon")


def test_failed_save_preserves_previous_model_and_metrics(
    spark, tmp_path, staged, monkeypatch
):
    store = Workspace(spark, str(tmp_path)).models
    store.save(
        "current",
        IDENTITY_PREPROCESSOR,
        staged,
        settings={"run": 1},
        metrics=[{"split": "val", "n_rows": 1}],
    )
    metrics_before = {
        path.name: path.read_bytes() for path in (tmp_path / "metrics").iterdir()
    }
    monkeypatch.setattr(DraftVersion, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.save(
            "current",
            IDENTITY_PREPROCESSOR,
            staged,
            settings={"run": 2},
            metrics=[{"split": "val", "n_rows": 2}],
        )
    assert store.load("current").version.manifest["settings"] == {"run": 1}
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "metrics").iterdir()
    } == metrics_before


def test_out_of_bag_scores_exclude_in_bag_trees(flat, train, fresh):
    forests = flat.stages.models
    layout = forests.layout
    train_pdf = train.select("*", layout.row_key(train)).toArrow().to_pandas()
    binned_columns = [
        np.searchsorted(edges, train_pdf[name])
        for name, edges in zip(FEATURE_NAMES, layout.bin_edges)
    ]
    bins = np.stack(binned_columns, axis=1).astype(np.uint8)
    vote_totals = np.zeros((len(train_pdf), 4))
    for subtree_row in forests.parts.where(F.col("node") != TOP_SUBTREE).collect():
        bootstrap_counts = trees.compute_bootstrap_counts(
            train_pdf.row_key.to_numpy(), layout.tree_plans()[subtree_row.tree_no].key
        )
        tree = trees.Tree.from_bytes(subtree_row.part)
        leaf_sizes = np.unique(
            tree.end_nodes(bins, np.flatnonzero(bootstrap_counts)), return_counts=True
        )[1]
        assert leaf_sizes.min() >= FOREST.min_leaf_rows
        row_indices, class_indices, votes = tree.cast_votes(
            bins, np.flatnonzero(bootstrap_counts == 0)
        )
        vote_totals[row_indices, class_indices] += votes
    has_votes = vote_totals.any(axis=1)
    is_correct = np.array(flat.classes)[vote_totals.argmax(axis=1)] == train_pdf.label
    report_df = inspection.out_of_bag_report(
        forests, {FLAT_STAGE: F.col("label")}, train, fresh
    )
    expected = (
        int(has_votes.sum()),
        float(is_correct[has_votes].mean()),
        accuracy(flat.predict(fresh)),
    )
    assert_rows(report_df, [(FLAT_STAGE, 900, *expected)])


def test_gini_and_permutation_importances_identify_informative_features(flat, fresh):
    gini = {
        row.feature: row.importance
        for row in flat.stages.models.feature_importances().collect()
    }
    assert min(gini["x"], gini["y"]) > 0.3 > gini["noise"] > gini["zero"] == 0
    assert sum(gini.values()) == pytest.approx(1)
    permutation_rows = inspection.permutation_importances(
        flat, fresh, FEATURE_NAMES
    ).collect()
    f1_drops = {row.feature: row.macro_f1_drop for row in permutation_rows}
    assert (
        min(f1_drops["x"], f1_drops["y"]) > 0.3
        and abs(f1_drops["noise"]) < 0.03
        and f1_drops["zero"] == 0
    )


def test_permutation_changes_only_one_feature(fresh):
    variants_df = inspection.build_permuted_variants(
        fresh, FEATURE_NAMES, repeats=1, seed=1
    )
    permuted_df = variants_df.where(F.col("position") == FEATURE_NAMES.index("y"))
    assert collect_sorted_rows(permuted_df.select("y")) == collect_sorted_rows(
        fresh.select("y")
    )
    assert collect_sorted_rows(permuted_df.select("x", "label")) == collect_sorted_rows(
        fresh.select("x", "label")
    )
    assert collect_sorted_rows(permuted_df.select("x", "y")) != collect_sorted_rows(
        fresh.select("x", "y")
    )


def test_unchanged_variants_reuse_original_prediction(flat, fresh):
    scored_row_counts = []

    def predict(variants_df):
        scored_row_counts.append(variants_df.count())
        return flat.predict(variants_df)

    predictions_df = inspection.build_permuted_variants(
        fresh, FEATURE_NAMES, 1, 1, predict
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        flat.predict(inspection.build_permuted_variants(fresh, FEATURE_NAMES, 1, 1))
    )
    assert predictions_df.count() == 5 * 600 and scored_row_counts[0] < 4 * 600


def test_softmax_regression_minimizes_objective(linear, train):
    coefficients = {
        row[1:3]: row.coefficient
        for row in linear.stages.models.coefficients().collect()
    }
    weights = np.array(
        [
            [coefficients[c, term] for c in linear.classes]
            for term in ["intercept", *FEATURE_NAMES]
        ]
    )
    train_pdf = train.toArrow().to_pandas()
    design_matrix = np.column_stack([np.ones(len(train_pdf)), train_pdf[FEATURE_NAMES]])
    label_indices = train_pdf.label.map(linear.classes.index).to_numpy()
    loss = plain.softmax_objective(weights, design_matrix, label_indices)[0]
    assert loss <= 1.001 * plain.minimize_softmax_objective(
        weights, design_matrix, label_indices
    )
    assert weights[0].sum() == pytest.approx(0, abs=1e-9) and not weights[-1].any()


def test_predict_handles_extreme_values(linear, flat, fresh):
    extreme_df = fresh.limit(1).withColumns(
        {"x": F.lit(float("inf")), "y": F.lit(-1.7e308)}
    )
    for model in (linear, flat):
        assert model.predict(extreme_df).first().prediction == "flood"


def test_staged_model_handles_single_label_and_empty_families(staged, fresh):
    assert staged.classes == [BENIGN, "probe", "scan", "flood"]
    assert list(staged.stages.models.classes) == ["gate", "family", "Recon"]
    predictions = staged.predict(fresh).collect()
    assert np.mean([row.prediction == row.label for row in predictions]) > 0.9
    for row in predictions:
        assert (row.prediction != BENIGN) == (row.p_attack >= 0.2)
        assert (row.family or "Benign") == TAXONOMY.family_by_label[row.prediction]


def test_staged_model_serves_marginal_predictions(staged, fresh):
    served_df = staged.serve(fresh)
    marginal_df = decisions.with_marginal_prediction(
        staged.with_stage_scores(fresh), staged.classes
    )
    columns = ["flow_id", "prediction", "confidence"]
    assert_rows(
        served_df.select(*columns), collect_sorted_rows(marginal_df.select(*columns))
    )
    for row in served_df.collect():
        assert sum(row.probabilities.values()) == pytest.approx(1)
        assert row.p_benign == row.probabilities[BENIGN] <= row.confidence


def test_fit_handles_single_class_and_rejects_empty_input(train, fresh):
    benign_only_model = StagedClassifier.fit(
        train.where(F.col("label") == BENIGN), FOREST, TAXONOMY
    )
    assert_rows(
        benign_only_model.predict(fresh).select("p_attack", "prediction").distinct(),
        [(0.0, BENIGN)],
    )
    assert_rows(
        benign_only_model.serve(fresh).select("confidence", "prediction").distinct(),
        [(1.0, BENIGN)],
    )
    with pytest.raises(InvalidInputError, match="no labelled rows"):
        FlatClassifier.fit(train.limit(0), SoftmaxRegression(), FEATURE_NAMES)


def test_save_replaces_previous_model_and_round_trips(
    spark, tmp_path, linear, staged, fresh
):
    store = Workspace(spark, str(tmp_path)).models
    for model in (linear, staged):
        store.save("current", IDENTITY_PREPROCESSOR, model, settings={})
        loaded = store.load("current")
        assert loaded.classifier.classes == model.classes
        assert collect_sorted_rows(loaded.predict(fresh)) == collect_sorted_rows(
            model.predict(fresh)
        )
    with pytest.raises(MissingInputError, match="'never saved'"):
        store.load("never saved")

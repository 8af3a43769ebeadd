"""Model diagnostics beyond holdout metrics: out-of-bag accuracy and permutation importance."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.hashing import (
    DEFAULT_SEED,
    flow_key,
    deterministic_random_long,
)
from flowwarden.functions.literals import sql_name, string_array
from flowwarden.models.classifiers import Classifier, Stages
from flowwarden.models.forests import Forests
from flowwarden.models.learners import Route
from flowwarden.operators import evaluation
from flowwarden.operators.labels import FAMILY_STAGE
from flowwarden.operators.reshape import feature_array, feature_name_column

_ROWS_PER_PERMUTATION_GROUP = 2000
_PERMUTATION_GROUPS_PER_TASK = 20
_BASELINE_POSITION = -1


def out_of_bag_report(
    forests: Forests,
    targets: Mapping[str, Column],
    train: DataFrame,
    holdout: DataFrame | None = None,
) -> DataFrame:
    """Compute each forest's out-of-bag accuracy on its training rows.

    This estimates accuracy on unseen flows without setting data aside. If ``holdout`` is given, the full
    forest's accuracy on it is also reported. ``targets`` are the columns the forests were fitted on.
    """
    stages = Stages(forests.classes, forests)
    # Evaluate each family's forest only on rows from that family.
    family_route_args = (
        (forests.classes[FAMILY_STAGE], targets[FAMILY_STAGE])
        if FAMILY_STAGE in forests.classes
        else ()
    )
    route = Route(*family_route_args, winners_only=True)

    def build_outcome(stage: str) -> Column:
        result = stages.answer(stage)
        is_scored = result["confidence"] > 0
        is_correct = F.when(
            is_scored, (result["prediction"] == targets[stage]).cast("double")
        )
        return F.when(
            targets[stage].isNotNull(), F.struct(is_correct.alias("is_right"))
        )

    outcomes = F.map_from_arrays(
        string_array(forests.classes), F.array(*map(build_outcome, forests.classes))
    )

    def explode_outcomes(scored_df: DataFrame, is_training: bool) -> DataFrame:
        exploded_df = scored_df.select(
            F.explode(outcomes).alias("forest", "outcome")
        ).dropna()
        return exploded_df.select(
            "forest", "outcome.is_right", F.lit(is_training).alias("is_training")
        )

    is_training = F.col("is_training")
    is_correct = F.col("is_right")
    outcomes_df = explode_outcomes(
        forests.with_out_of_bag_probabilities(train, route), True
    )
    if holdout is not None:
        outcomes_df = outcomes_df.union(
            explode_outcomes(
                forests.with_probabilities(
                    holdout.filter(F.col("label").isNotNull()), route
                ),
                False,
            )
        )
    return outcomes_df.groupBy("forest").agg(
        F.count_if(is_training).alias("train_rows"),
        F.count(F.when(is_training, is_correct)).alias("oob_rows"),
        F.avg(F.when(is_training, is_correct)).alias("oob_accuracy"),
        F.avg(F.when(~is_training, is_correct)).alias("holdout_accuracy"),
    )


def permutation_importances(
    classifier: Classifier,
    flows: DataFrame,
    features: Sequence[str],
    repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the drop in macro F1 and accuracy on labelled, preprocessed flows when each feature is permuted.

    Unlike Gini importance, this is not biased towards high-cardinality features. All
    features and repeats are scored in one job, and the scoring tasks output only confusion counts.
    """
    variants_df = build_permuted_variants(
        flows.filter(F.col("label").isNotNull()),
        features,
        repeats,
        seed,
        classifier.predict,
    )
    group_cols = ["repeat_no", "position"]
    counts_df = evaluation.confusion_counts(variants_df, group_cols)

    def get_baseline(metric: str) -> Column:
        baseline_value = F.when(F.col("position") == _BASELINE_POSITION, F.col(metric))
        return F.max(baseline_value).over(Window.partitionBy("repeat_no"))

    macro_f1_drop = F.col("baseline_macro_f1") - F.col("macro_f1")
    rank_window = Window.orderBy(F.desc("macro_f1_drop"), "position")
    return (
        evaluation.overall_metrics(counts_df, group_cols)
        .withColumns(
            {
                f"baseline_{name}": get_baseline(name)
                for name in ("macro_f1", "accuracy")
            }
        )
        .filter(F.col("position") != _BASELINE_POSITION)
        .groupBy("position")
        .agg(
            feature_name_column(features),
            F.max("baseline_macro_f1").alias("baseline_macro_f1"),
            F.avg(macro_f1_drop).alias("macro_f1_drop"),
            F.stddev_pop(macro_f1_drop).alias("macro_f1_drop_std"),
            F.max("baseline_accuracy").alias("baseline_accuracy"),
            F.avg(F.col("baseline_accuracy") - F.col("accuracy")).alias(
                "accuracy_drop"
            ),
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
        .drop("position")
    )


def build_permuted_variants(
    flows: DataFrame,
    features: Sequence[str],
    repeats: int,
    seed: int,
    predict: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """For each ``repeat_no``, return one copy of the flows per permuted feature ``position``, plus a baseline (-1).

    Rows are randomly assigned to groups of bounded size, and each takes its values from the next row in
    its group, wrapping around. This cyclic shift is a true permutation without a global sort or a self-join.

    Permuting leaves most flag and counter values unchanged. Those variants reuse the baseline row's
    prediction, so ``predict`` runs only on the baseline and the variants that differ from it.
    """
    spark = flows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    n_groups = flows.count() // _ROWS_PER_PERMUTATION_GROUP + 1
    random_key = deterministic_random_long(
        F.struct("repeat_no", flow_key(flows, features)), "permutation", seed
    )
    group_window = Window.partitionBy("repeat_no", "ring").orderBy("draw")
    next_values = F.coalesce(
        F.lead("own").over(group_window), F.first("own").over(group_window)
    )
    all_positions = F.sequence(F.lit(0), F.lit(len(features) - 1))
    changed_positions = F.filter(
        all_positions, lambda pos: ~F.col("own")[pos].eqNullSafe(F.col("donor")[pos])
    )
    unchanged_positions = F.array_prepend(
        F.array_except(all_positions, "changed"), _BASELINE_POSITION
    )
    positions_by_variant = F.concat(
        F.array(unchanged_positions), F.transform("changed", lambda pos: F.array(pos))
    )
    feature_exprs = (
        f"IF(position = {position}, donor[{position}], own[{position}]) AS {sql_name(name)}"
        for position, name in enumerate(features)
    )
    return (
        flows.withColumn("repeat_no", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
        .select(
            "label",
            "repeat_no",
            feature_array(features).alias("own"),
            random_key.alias("draw"),
        )
        .withColumn("ring", F.pmod("draw", F.lit(n_groups)))
        .repartition(
            max(4 * parallelism, repeats * n_groups // _PERMUTATION_GROUPS_PER_TASK),
            "repeat_no",
            "ring",
        )
        .withColumn("donor", next_values)
        .withColumn("changed", changed_positions)
        .withColumn("positions", F.explode(positions_by_variant))
        .withColumn("position", F.col("positions")[0])
        .selectExpr("label", "repeat_no", "positions", *feature_exprs)
        .transform(predict)
        .withColumn("positions", F.explode("positions"))
        .withColumnRenamed("positions", "position")
    )

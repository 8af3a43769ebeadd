"""Feature drift detection between a model's training data and live traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.numeric import finite_or_null_sql
from flowwarden.operators.ranking import ROWS_PER_SORT_TASK, with_running_total
from flowwarden.operators.reshape import every_position, feature_name_column, melt
from flowwarden.schema import FEATURES
from flowwarden.session import checkpoint_dataframe

DRIFT_THRESHOLD = 0.1
_DATASET_NAMES = ("train", "live")


def compute_feature_drift(
    train_df: DataFrame,
    live_df: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    features: Sequence[str] = FEATURES,
    rows_per_task: int = ROWS_PER_SORT_TASK,
) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance over finite values, and a ``drifted`` flag.

    Also reports each dataset's finite value count and missing rate, and the number of live values outside
    the training range (``out_of_range``). The comparison columns are null if either dataset has no finite
    values. Values are counted before the shuffle and running totals are computed over range partitions,
    so no single task sorts an entire feature.
    """

    def melt_dataset(flows: DataFrame, dataset: str) -> DataFrame:
        return melt(flows, features).select(
            "position", F.expr(finite_or_null_sql("value")), F.lit(dataset)
        )

    placeholders = every_position(train_df.sparkSession, features).selectExpr(
        "position", "double(NULL) value", "'' side"
    )
    counts = checkpoint_dataframe(
        placeholders.union(melt_dataset(train_df, "train"))
        .union(melt_dataset(live_df, "live"))
        .groupBy("position", "value")
        .agg(
            *(
                F.count_if(F.col("side") == dataset).alias(dataset)
                for dataset in _DATASET_NAMES
            )
        )
    )
    totals = counts.groupBy("position").agg(
        *(
            F.expr(f"sum(IF(value IS NULL, 0, {dataset})) AS {dataset}_values")
            for dataset in _DATASET_NAMES
        ),
        *(
            F.expr(
                f"try_divide(sum(IF(value IS NULL, {ds}, 0)), sum({ds})) AS {ds}_missing_share"
            )
            for ds in _DATASET_NAMES
        ),
    )
    cumulative = counts.filter(F.col("value").isNotNull())
    n_rows = counts.count()
    for dataset in _DATASET_NAMES:
        cumulative = with_running_total(
            cumulative,
            f"{dataset}_so_far",
            F.col(dataset),
            ["value"],
            within=["position"],
            n_rows=n_rows,
            rows_per_task=rows_per_task,
        )
    drift_metrics = (
        cumulative.join(
            F.broadcast(totals.filter("train_values > 0 AND live_values > 0")),
            "position",
        )
        .groupBy("position")
        .agg(
            F.expr(
                "max(abs(train_so_far / train_values - live_so_far / live_values)) AS ks_distance"
            ),
            F.expr(
                "sum(IF(train = 0 AND train_so_far IN (0, train_values), live, 0)) AS out_of_range"
            ),
        )
    )
    drifted = (F.round("ks_distance", 12) > threshold).alias("drifted")
    return (
        totals.join(drift_metrics, "position", "left")
        .select(feature_name_column(features), "*", drifted)
        .drop("position")
    )

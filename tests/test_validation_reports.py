"""Tests for the flat classifier's validation reports, using synthetic data."""

from pyspark.sql import functions as F

from flowwarden.models.classifiers import FLAT_STAGE, FlatClassifier, Stages
from flowwarden.schema import BENIGN


def test_margin_reports_share_single_scan_of_scores(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("array<struct<label: string, p: double>>")
    def make_probs(row_id):
        udf_calls.add(1)
        return (
            [("BenignTraffic", 0.1), ("flood", 0.9)]
            if row_id % 2
            else [("BenignTraffic", 0.44), ("flood", 0.56)]
        )

    label = F.when(F.col("id") % 2 == 1, "flood").otherwise(BENIGN)
    predictions_df = spark.range(20, numPartitions=1).select(
        label.alias("label"), make_probs("id").alias("probs")
    )
    reports = FlatClassifier(
        Stages({FLAT_STAGE: [BENIGN, "flood"]}, None)
    ).validation_reports(predictions_df)
    assert len(reports["margin_sweep"].collect()) == 13
    calls_after_sweep = udf_calls.value
    (best_margin,) = reports["best_margin"].collect()
    assert (best_margin.step_no, best_margin.macro_f1) == (3, 1)
    assert udf_calls.value == calls_after_sweep

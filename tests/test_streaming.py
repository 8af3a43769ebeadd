"""Tests that streaming results match batch results across micro-batches and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowwarden.models.forests import BROADCAST_LIMIT_SETTING
from flowwarden.plans.scoring import REJECTS_TABLE, RESPONSES_TABLE, build_responses
from flowwarden.queries.statements import load_statements
from flowwarden.schema import LIVE_FLOW_SCHEMA, REQUEST_SCHEMA, SCORE_LOG_SCHEMA
from flowwarden.sources.requests import (
    accepted_records,
    check_requests,
    rejected_requests,
)
from flowwarden.sources.tables import read_table
from flowwarden.storage import DraftVersion
from flowwarden.streaming import captures, detection, monitoring, requests
from flowwarden.streaming.runtime import StreamJob, read_parquet_stream, await_queries
from flowwarden.taxonomy import DEFAULT_TAXONOMY
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_arrow,
    collect_sorted_rows,
    setting,
    write_files,
)


@pytest.fixture
def job(spark, tmp_path):
    return StreamJob(spark, f"{tmp_path}/job")


def iter_file_streams(spark, tmp_path, schema, *runs):
    """For each run, write its tables as Parquet files and yield a new stream reading one file per micro-batch."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir(parents=True)
    for run_index, tables in enumerate(runs):
        for file_index, table in enumerate(tables):
            pq.write_table(table, source_dir / f"{run_index}-{file_index}.parquet")
        yield read_parquet_stream(spark, str(source_dir), schema, max_files_per_batch=1)


def test_score_aggregates_handle_restart_and_late_data(spark, small_dir, tmp_path, job):
    score_log = read_arrow(small_dir, "score_log")
    for stream_df in iter_file_streams(
        spark,
        tmp_path,
        SCORE_LOG_SCHEMA,
        [score_log[300:]],
        [score_log[:90], score_log[90:300]],
    ):
        predictions_df = monitoring.logged_predictions(stream_df)
        await_queries(
            monitoring.append_alerts(predictions_df, job),
            monitoring.track_summary(predictions_df, job),
            monitoring.track_top_attacks(predictions_df, job),
            monitoring.track_hourly_alerts(predictions_df, job),
            monitoring.track_class_report(predictions_df, job, DEFAULT_TAXONOMY),
        )
    statements = load_statements()
    assert_matches_sql(job.appended("alerts"), statements["stream_alerts"], small_dir)
    for table in ("summary", "top_attacks", "hourly_alerts", "class_report"):
        assert_matches_sql(job.current(table), statements[f"stream_{table}"], small_dir)


def test_streaming_detection_matches_batch_scoring(
    spark, small_dir, tmp_path, job, hierarchy
):
    flows = read_arrow(small_dir, "live_flows")
    for stream_df in iter_file_streams(
        spark, tmp_path, LIVE_FLOW_SCHEMA, [flows[:70]], [flows[70:]]
    ):
        await_queries(
            *detection.detect_attacks(stream_df, hierarchy, job),
            detection.append_features(stream_df, hierarchy.preprocessor, job),
            monitoring.track_feed_quality(stream_df, job),
        )
    flows_df = read_table(spark, small_dir, "live_flows")
    expected_detections = detection.build_detections(flows_df, hierarchy).toArrow()
    assert collect_sorted_rows(
        job.appended(detection.DETECTIONS_TABLE)
    ) == collect_sorted_rows(expected_detections)
    expected_features = collect_sorted_rows(hierarchy.preprocessor.transform(flows_df))
    assert (
        collect_sorted_rows(job.appended(detection.FEATURES_TABLE)) == expected_features
    )
    summary = job.current(monitoring.SUMMARY_TABLE).first()
    assert (summary.n_rows, summary.n_alerts) == (
        len(flows),
        sum(expected_detections["is_alert"].to_pylist()),
    )
    assert job.current(monitoring.TOP_ATTACKS_TABLE).count() == 3
    statement = load_statements()["stream_feed_quality"]
    assert_matches_sql(job.current(monitoring.FEED_QUALITY_TABLE), statement, small_dir)


def test_retried_requests_are_deduplicated_across_restarts(
    spark, small_dir, tmp_path, job, hierarchy
):
    raw_requests = read_arrow(small_dir, "predict_requests")
    serving_job = StreamJob(spark, f"{tmp_path}/serving")
    for stream_df in iter_file_streams(
        spark, tmp_path, REQUEST_SCHEMA, [raw_requests[:60]], [raw_requests]
    ):
        await_queries(*requests.route_requests(stream_df, job))
        await_queries(*requests.serve_requests(stream_df, hierarchy, serving_job))
    checked_df = check_requests(read_table(spark, small_dir, "predict_requests"))
    assert collect_sorted_rows(
        job.appended(requests.RECORDS_TABLE)
    ) == collect_sorted_rows(accepted_records(checked_df))
    assert collect_sorted_rows(
        serving_job.appended(RESPONSES_TABLE)
    ) == collect_sorted_rows(build_responses(checked_df, hierarchy))
    for completed_job in (job, serving_job):
        assert collect_sorted_rows(
            completed_job.appended(REJECTS_TABLE)
        ) == collect_sorted_rows(rejected_requests(checked_df))


def test_streaming_matches_batch_when_forest_exceeds_broadcast_limit(
    spark, small_dir, tmp_path, job, hierarchy
):
    flows = read_arrow(small_dir, "live_flows")
    raw_requests = read_arrow(small_dir, "predict_requests")
    expected_detections = collect_sorted_rows(
        detection.build_detections(
            read_table(spark, small_dir, "live_flows"), hierarchy
        )
    )
    expected_responses = collect_sorted_rows(
        build_responses(
            check_requests(read_table(spark, small_dir, "predict_requests")), hierarchy
        )
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "100"):
        for stream_df in iter_file_streams(
            spark, tmp_path / "flows", LIVE_FLOW_SCHEMA, [flows[:70]], [flows[70:]]
        ):
            await_queries(*detection.detect_attacks(stream_df, hierarchy, job))
        for stream_df in iter_file_streams(
            spark,
            tmp_path / "bodies",
            REQUEST_SCHEMA,
            [raw_requests[:60]],
            [raw_requests],
        ):
            await_queries(*requests.serve_requests(stream_df, hierarchy, job))
    assert (
        collect_sorted_rows(job.appended(detection.DETECTIONS_TABLE))
        == expected_detections
    )
    assert collect_sorted_rows(job.appended(RESPONSES_TABLE)) == expected_responses


def test_empty_stream_produces_empty_tables(spark, small_dir, tmp_path, job):
    empty_flows = read_arrow(small_dir, "live_flows")[:0]
    for stream_df in iter_file_streams(
        spark, tmp_path, LIVE_FLOW_SCHEMA, [], [empty_flows]
    ):
        await_queries(
            monitoring.track_feed_quality(stream_df, job), job.append("copy", stream_df)
        )
        assert job.current(monitoring.FEED_QUALITY_TABLE).isEmpty()
        assert job.appended("copy").isEmpty()


def test_running_job_propagates_rows_through_chained_queries(
    spark, small_dir, tmp_path
):
    job = StreamJob(spark, f"{tmp_path}/job", "100 milliseconds")
    score_log = read_arrow(small_dir, "score_log")
    (stream_df,) = iter_file_streams(
        spark, tmp_path, "score_id bigint", [score_log[:5], score_log[5:9]]
    )
    upstream_query, intermediate_df = job.relay("copy", stream_df)
    queries = [
        upstream_query,
        job.keep_current("total", intermediate_df.groupBy().count()),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows(job.current("total"), [(9,)])


def test_capture_file_counts_are_idempotent_on_batch_replay(tmp_path, job, monkeypatch):
    initial_files = {
        "a.csv": ["Label,rate", "XSS,1", "XSS,1", "XSS,2", ",3"],
        "notes.txt": ["label", "x"],
    }
    folder = write_files(tmp_path / "raw", initial_files)
    original_publish = DraftVersion.publish

    def publish_and_crash(draft, manifest):
        original_publish(draft, manifest)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DraftVersion, "publish", publish_and_crash)
        await_queries(captures.track_capture_targets(folder, job))

    write_files(
        Path(folder), {"back fill/[old].csv": ["rate,LABEL", "1,XSS", "1,Novel"]}
    )
    os.utime(Path(folder, "back fill/[old].csv"), (1e9, 1e9))
    await_queries(captures.track_capture_targets(folder, job))
    assert_rows(
        job.current(captures.TARGETS_TABLE),
        [("XSS", 4, 2, 2, 0.5), ("Novel", 1, 2, 1, 1.0)],
    )

    write_files(
        Path(folder),
        dict.fromkeys(["_b.csv", "_old/c.csv", ".d.csv"], ["label", "Novel"]),
    )
    for _ in range(2):
        await_queries(captures.track_capture_targets(folder, job))
        assert_rows(
            job.current(captures.TARGETS_TABLE),
            [("XSS", 4, 4, 4, 1.0), ("Novel", 4, 4, 4, 1.0)],
        )

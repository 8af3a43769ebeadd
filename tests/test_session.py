"""Tests for scratch storage, caching, session settings and concurrent execution."""

from types import SimpleNamespace

import pytest

from flowwarden import session
from flowwarden.errors import InvalidInputError
from flowwarden.storage import StoragePath
from tests.support import get_physical_plan


def make_fake_cluster_session(conf):
    """Return a fake cluster session with no checkpoint directory set on its SparkContext."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        session.get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_fake_cluster_session({}))


def test_cleanup_removes_only_registered_scratch_folders(spark, monkeypatch):
    monkeypatch.setattr(session, "_scratch_folders", [])
    scratch_file = StoragePath(spark, f"{session.scratch_folder(spark, 'own')}/file")
    unrelated_file = StoragePath(
        spark, f"{session.get_shared_folder(spark)}/foreign/file"
    )
    for file in (scratch_file, unrelated_file):
        file.write_text("text")
    session.cleanup_scratch_folders()
    assert unrelated_file.exists() and not scratch_file.exists()


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with session.temporary_tables(spark, "test") as materialize:
        df = materialize(spark.range(3))
        file = StoragePath(spark, df.inputFiles()[0])
        assert df.count() == 3 and file.exists()
    assert not file.exists()


def test_wide_plan_settings_preserve_user_overrides(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.codegen.hugeMethodLimit", "12345")
    session.apply_wide_plan_settings(new_session)
    assert [new_session.conf.get(name) for name in session.WIDE_PLAN_SETTINGS] == [
        "12345",
        "false",
    ]


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_unpersist_preserves_other_cache_of_identical_plan(spark):
    with session.cached(spark.range(3)) as outer_df:
        with session.cached(spark.range(3)) as inner_df:
            assert inner_df.columns == ["id"]
        assert "InMemoryTableScan" in get_physical_plan(outer_df.filter("id > 0"))
    assert "InMemoryTableScan" not in get_physical_plan(outer_df.filter("id > 0"))


def test_estimate_input_bytes_sums_file_sizes_across_sources(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table")
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("table/*.parquet"))
    assert session.estimate_input_bytes(df.filter("id > 5")) == n_bytes
    assert session.estimate_input_bytes(df.join(df, "id")) == 2 * n_bytes
    assert session.estimate_input_bytes(spark.createDataFrame([(1,)], "id int")) > 2**60

"""Readers for the Parquet tables in a data folder, each a file or folder named ``<table>.parquet``.

``sample_flows``
    Labelled raw flows for training: ``flow_id``, the features, ``label``.
``holdout_flows``
    Separately captured flows for model evaluation; also has ``split`` ('val' or 'test').
``live_flows``
    A feed of raw flows with ``sent_at`` and, where known, the expected ``label``.
``capture_lines``
    Raw CSV exports with one row per line: ``file_path``, ``line_no``, ``line_text``.
``predict_requests``
    Raw scoring requests: ``request_id``, ``sent_at`` and a JSON ``body``.
``score_log``, ``stage_log``
    Logged flat and stage scores; see :mod:`flowwarden.operators.decisions` for the schemas.
``label_taxonomy``
    The known classes: ``label``, ``family``, ``family_order``.
``metric_files``
    Metrics files from past training runs: ``file_name``, ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwarden.schema import SAMPLE_COLUMNS
from flowwarden.storage import escape_glob_path
from flowwarden.taxonomy import Taxonomy

_TAXONOMY_SCHEMA = "label string, family string, family_order bigint"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(escape_glob_path(table_path(data_dir, name)))


def read_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled raw flows, with columns in canonical order."""
    return read_table(spark, data_dir, "sample_flows").selectExpr(
        "flow_id", *SAMPLE_COLUMNS
    )


def read_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Read the label taxonomy from the data folder."""
    path = escape_glob_path(table_path(data_dir, "label_taxonomy"))
    return Taxonomy.from_table(spark.read.schema(_TAXONOMY_SCHEMA).parquet(path))

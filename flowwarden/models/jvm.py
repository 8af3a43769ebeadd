"""Run the most expensive forest tasks as Java ``mapPartitions`` functions.

A tree does a few additions per row at each level, which in NumPy takes many passes over temporary
arrays. The classes in ``java/`` do the same work in plain loops and produce identical forests and scores.
They are compiled once per application by Janino, which ships with Spark, so nothing has to be built or
installed. Janino does not support lambdas and ignores type arguments, hence the casts in those files.
"""

from __future__ import annotations

import base64
import json
import threading
from collections.abc import Sequence
from importlib import resources
from weakref import WeakKeyDictionary

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowwarden.models.forest_tasks import RoutePlan, TreePlan
from flowwarden.models.gini import TIE_TOLERANCE, SplitRules
from flowwarden.models.trees import POISSON_LOOKUP_TABLE
from flowwarden.session import write_shared_archive

# Set to false if the application is not allowed to add JARs. All tasks then run in Python, several times slower.
JVM_TASKS_SETTING = "spark.flowwarden.forest.jvmTasks"

_loaders: WeakKeyDictionary[SparkContext, JavaObject] = WeakKeyDictionary()
_compile_lock = threading.Lock()


def is_enabled(spark: SparkSession) -> bool:
    """Return whether JVM forest tasks are enabled for the session."""
    return spark.conf.get(JVM_TASKS_SETTING, "true").lower() != "false"


def build_forest_fields(plans: Sequence[TreePlan]) -> dict:
    """Build the field values for ``ForestTask``."""
    return {
        "stageOfTree": [plan.stage_no for plan in plans],
        "treeKeys": np.array([plan.key for plan in plans], np.uint64),
        "drawsByTicket": POISSON_LOOKUP_TABLE.tobytes(),
    }


def build_training_fields(
    plans: Sequence[TreePlan], rules: Sequence[SplitRules]
) -> dict:
    """Build the field values for ``TrainingTask``. The stages' rules differ only in their class weights."""
    return {
        **build_forest_fields(plans),
        "classWeights": [stage_rules.class_weights for stage_rules in rules],
        "binCentres": rules[0].bin_centres,
        "nCandidates": rules[0].n_candidates,
        "minLeafRows": rules[0].min_leaf_rows,
        "tieTolerance": TIE_TOLERANCE,
    }


def build_route_fields(route: RoutePlan, plans: Sequence[TreePlan]) -> dict:
    """Build the ``ScoreRows`` fields that route rows to stages."""
    stage_by_offset = {plan.first_class: plan.stage_no for plan in plans}
    return {
        "alternatives": list(route.stages),
        "chooserStage": stage_by_offset[route.chooser.start] if route.chooser else -1,
        "gateStage": stage_by_offset[route.gate.start] if route.gate else -1,
        "gateClass": route.gate_class,
        "threshold": route.threshold,
        "winnersOnly": route.winners_only,
    }


def build_storage_fields(
    spark: SparkSession, folder: str, places: Sequence[tuple[int, int, str, int]]
) -> dict:
    """Build the ``ScoreRows`` storage fields from ``(tree_no, node, file name, row group)`` subtree locations."""
    file_indices = {
        name: index
        for index, name in enumerate(sorted({location[2] for location in places}))
    }
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return {
        "fileSettings": spark._jvm.org.apache.spark.util.SerializableConfiguration(
            hadoop_conf
        ),
        "folder": folder,
        "files": list(file_indices),
        "places": [
            (tree_no, node, file_indices[name], row_group)
            for tree_no, node, name, row_group in places
        ],
    }


def map_partitions(
    frame: DataFrame, task: str, fields: dict, schema: StructType | str
) -> DataFrame:
    """Run the Java class ``task``, with its public ``fields`` set, on each partition of a batch or streaming DataFrame."""
    spark = frame.sparkSession
    jackson = spark._jvm.com.fasterxml.jackson
    sql = spark._jvm.org.apache.spark.sql
    allow_non_finite = getattr(
        jackson.core, "JsonParser$Feature"
    ).ALLOW_NON_NUMERIC_NUMBERS
    mapper = jackson.databind.ObjectMapper().configure(allow_non_finite, True)
    json_fields = {
        name: value
        for name, value in fields.items()
        if not isinstance(value, JavaObject)
    }
    task_class = _get_class_loader(spark).loadClass(f"flowwarden.{task}")
    partition_func = mapper.readValue(
        json.dumps(json_fields, default=_to_builtin), task_class
    )
    for name in fields.keys() - json_fields.keys():
        task_class.getField(name).set(partition_func, fields[name])
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    encoder = sql.Encoders.row(sql.types.DataType.fromJson(output_schema.json()))
    return DataFrame(frame._jdf.mapPartitions(partition_func, encoder), spark)


def _to_builtin(value: bytes | np.ndarray) -> object:
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    return (value.view(np.int64) if value.dtype == np.uint64 else value).tolist()


def _get_class_loader(spark: SparkSession) -> JavaObject:
    """Return the class loader for the tasks, compiling them and shipping a JAR to executors on first use."""
    sc = spark.sparkContext
    reflect = spark._jvm.org.codehaus.commons.compiler.util.reflect
    with _compile_lock:
        if sc not in _loaders:
            parent_loader = sc._jsc.getClass().getClassLoader()
            class_files = _compile(sc, parent_loader)
            sc._jsc.addJar(
                write_shared_archive(spark, "flowwarden.jar", dict(class_files))
            )
            _loaders[sc] = reflect.ByteArrayClassLoader(class_files, parent_loader)
        return _loaders[sc]


def _compile(sc: SparkContext, parent_loader: JavaObject) -> JavaObject:
    """Compile the Java sources and return a Java map from class file name to bytecode."""
    janino = sc._jvm.org.codehaus.janino
    resource_pkg = sc._jvm.org.codehaus.commons.compiler.util.resource
    paths = [
        path
        for path in resources.files(__package__).joinpath("java").iterdir()
        if path.name.endswith(".java")
    ]
    sources = sc._gateway.new_array(resource_pkg.Resource, len(paths))
    for index, path in enumerate(paths):
        sources[index] = resource_pkg.StringResource(path.name, path.read_text("utf-8"))
    class_files = sc._jvm.java.util.HashMap()
    compiler = janino.Compiler()
    compiler.setIClassLoader(janino.ClassLoaderIClassLoader(parent_loader))
    compiler.setClassFileCreator(resource_pkg.MapResourceCreator(class_files))
    compiler.setClassFileFinder(resource_pkg.ResourceFinder.EMPTY_RESOURCE_FINDER)
    compiler.setDebugSource(True)
    compiler.setDebugLines(True)
    compiler.compile(sources)
    return class_files

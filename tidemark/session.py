"""Spark session configuration, the shared scratch directory, and helpers for running job steps."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

JOB_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle for the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs aggregate many small sketches, percentiles and lists. By default, Spark falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # JVM case mappings are sufficient for names, and ICU mappings take seconds to load on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Each job runs dozens of small queries, which would cause evictions at the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With one session per application there are no artifacts to isolate, and isolation slows down class loading.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_STEPS = 16
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()
_checkpoint_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_defaults(spark)
    return spark


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply the default configuration that jobs rely on, without overriding explicitly set values."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir` that is deleted when the application exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within the block on exit. Those DataFrames cannot be read afterwards."""
    with HadoopFileSystem(spark).temporary_folder(_get_scratch_root(spark)) as temp_dir:
        token = _checkpoint_dir.set(temp_dir)
        try:
            yield
        finally:
            _checkpoint_dir.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    with _scratch_lock:
        shared_dir = _get_shared_dir(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = HadoopFileSystem(spark).make_scratch_folder(
                shared_dir
            )
        return _scratch_roots[cache_key]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size statistics, which it
    needs to decide whether the DataFrame can be broadcast.
    """
    spark = df.sparkSession
    path = (
        f"{_checkpoint_dir.get() or _get_scratch_root(spark)}/step-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small ones share the cluster, and return their results in order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def union_successful_parts(
    spark: SparkSession, part_builders: Mapping[str, Callable[[], DataFrame]]
) -> tuple[DataFrame, dict[str, str]]:
    """Materialize the union of the named parts, skipping any that fail.

    Returns the union and the error message for each failed part. Failures are rare, so all parts first run as a single
    query and are retried individually only if it fails. If every part fails, the error is assumed to be systemic
    and is re-raised.
    """
    try:
        return (
            materialize(
                reduce(
                    DataFrame.unionByName,
                    run_concurrently(spark, *part_builders.values()),
                )
            ),
            {},
        )
    except SPARK_ERRORS:
        successful_dfs, errors = [], {}
        for name, build_part in part_builders.items():
            try:
                successful_dfs.append(materialize(build_part()))
            except SPARK_ERRORS as error:
                errors[name] = summarize_error(error)
                log.error("%s failed: %s", name, errors[name])
        if not successful_dfs:
            raise
        return reduce(DataFrame.unionByName, successful_dfs), errors


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]

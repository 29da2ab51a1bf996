"""Default Spark configuration that the jobs are tuned for. It does not affect results.

Values set by spark-submit, spark-defaults.conf or the caller take precedence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark.sql import SparkSession

_COMMON_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_TASK_MEMORY_DEFAULTS = {
    # Aggregating or sorting a split holds all of it in memory, where Parquet data expands 10x or more.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    # Concurrent writers avoid a sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# In local mode, listing directories on the driver is faster than launching a listing job.
_LOCAL_MODE_DEFAULTS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.hive.gatherFastStats": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracks the partition count last set by this module, to distinguish it from a user override.
_MANAGED_PARTITIONS_KEY = "tripstrata.shuffleWidth"
_ROWS_PER_PARTITION = 500_000
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_KEY_BYTES = 8

_conf_override_lock = RLock()


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    # An isolated class loader would make a stream recompile its generated code on every start.
    defaults = {"spark.sql.artifact.isolation.enabled": "false"}
    if runs_locally(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def bound_task_memory(spark: SparkSession) -> None:
    """Apply defaults to an existing session so that task memory does not grow with input size.

    The settings are not reverted, because Spark reads them only when a lazy result is evaluated.
    """
    _set_if_unset(spark, _TASK_MEMORY_DEFAULTS)


def scale_shuffle_partitions(spark: SparkSession, row_count: int) -> None:
    """Scale the initial shuffle partition count for `row_count`, as aggregation holds a whole partition in memory.

    AQE coalesces small partitions but cannot split a large one for an aggregation. The count stays set
    on the session and never decreases, because Spark reads it only when a lazy result is evaluated.
    """
    target_count = ceil(row_count / _ROWS_PER_PARTITION)
    with _conf_override_lock:
        current_count = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        is_managed = current_count in (
            None,
            spark.conf.get(_MANAGED_PARTITIONS_KEY, None),
        )
        if is_managed and target_count > int(
            current_count or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            for key in (_INITIAL_PARTITIONS_KEY, _MANAGED_PARTITIONS_KEY):
                spark.conf.set(key, str(target_count))


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    applied_keys = _set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def grouping_keys(spark: SparkSession) -> Iterator[None]:
    """Limit partition coalescing for jobs in this context that shuffle only hashes or IDs.

    AQE coalesces partitions by shuffle size. By default that assigns millions of such keys to one
    task, and each key takes ten times as much space in the task's hash table.
    """
    with borrowed_settings(
        spark, {_ADVISORY_PARTITION_SIZE_KEY: str(_ROWS_PER_PARTITION * _KEY_BYTES)}
    ):
        yield


@contextmanager
def stream_settings(
    spark: SparkSession, extra_settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the streaming defaults and `extra_settings`. Streams started in this context keep a copy.

    The changes are visible to other threads sharing the session, so they must not include a setting that
    Spark reads at both planning and execution time, such as the number of concurrent file writers.
    """
    with _conf_override_lock, borrowed_settings(
        spark, _stream_defaults(spark) | dict(extra_settings)
    ):
        yield


def build_session(
    app_name: str = "tripstrata",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the default configuration. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    _set_if_unset(
        spark,
        _COMMON_DEFAULTS
        | _stream_defaults(spark)
        | (_LOCAL_MODE_DEFAULTS if runs_locally(spark) else {}),
    )
    bound_task_memory(spark)
    return spark

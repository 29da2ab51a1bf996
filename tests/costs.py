"""Helpers for generating synthetic trips in bulk and collecting Spark execution metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df, make_trip

TRIP_COUNT = 60_000


def generate_trips(spark: SparkSession, num_trips: int = TRIP_COUNT) -> DataFrame:
    """Generate a single partition of valid trips, four seconds apart, with sequential IDs starting at 0."""
    template_df = create_df(spark, "trips", [make_trip(0)])
    columns = {
        name: F.lit(value).cast(dtype)
        for (name, dtype), value in zip(template_df.dtypes, template_df.first())
    }
    pickup = F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + id * INTERVAL 4 SECONDS")
    columns |= {
        "trip_id": F.col("id"),
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + F.expr("INTERVAL 10 MINUTES"),
        **{
            name: F.xxhash64(F.lit(name), "id") / 1e18
            for name in ("extra", "tip_amount", "total_amount")
        },
    }
    return spark.range(num_trips, numPartitions=1).select(
        *[column.alias(name) for name, column in columns.items()]
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's Spark metrics on exit.

    `read_rows`, `shuffled_rows`, `shuffled_bytes` and `memory` (peak execution memory) are summed over all tasks.
    `held_rows` is the maximum number of shuffle records one task read into memory to aggregate, sort or join.
    """
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages() -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    metrics = Counter()
    yield metrics
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        metrics["read_rows"] += stage.inputRecords()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["memory"] += stage.peakExecutionMemory()
        if (
            stage.peakExecutionMemory()
            and stage.shuffleReadRecords() > metrics["held_rows"]
        ):
            tasks = (
                jvm_context.statusStore()
                .taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
                .iterator()
            )
            while tasks.hasNext():
                records_read = (
                    tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()
                )
                metrics["held_rows"] = max(metrics["held_rows"], records_read)

"""Replay historical data through a streaming job in its original delivery order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.frames import coalesce_for_sketch
from tripstrata.operators.quantiles import approx_quantiles
from tripstrata.sources import files
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.landing import EMPTY_DELIVERY, delivery_folder, land_deliveries
from tripstrata.streaming.runner import StreamJob


class Deliveries:
    """A table split into deliveries by an expression and staged outside the landing area.

    The table is written once. Iterating moves each complete delivery into the source's landing
    directory, in ascending order, so a stream never reads a partial delivery.
    """

    def __init__(self, lake: Lakehouse, source: str, rows: DataFrame, delivery: Column):
        self._spark = lake.spark
        self._waiting = f"{lake.root}/backfill/{source}"
        self._landing = lake.landing(source)
        names = land_deliveries(rows, self._waiting, delivery)
        all_numeric = all(name.lstrip("-").isdigit() for name in names)
        self.names = sorted(names, key=int if all_numeric else None)

    def __iter__(self) -> Iterator[str]:
        files.make_folder(self._spark, self._landing)
        for name in self.names:
            target = delivery_folder(self._landing, name)
            if name != EMPTY_DELIVERY or not files.exists(self._spark, target):
                files.move(self._spark, delivery_folder(self._waiting, name), target)
            yield name


def backfill(job: StreamJob, deliveries: Deliveries) -> None:
    """Land each delivery in turn and run the job until it has processed all available files."""
    for _ in deliveries:
        job.drain()


def bucket_by_received_at(messages: DataFrame, num_buckets: int) -> Column:
    """Return a delivery number column that splits messages into roughly equal buckets ordered by `received_at`."""
    epoch_seconds = F.unix_timestamp("received_at")
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets + 1)]
    bounds = (
        coalesce_for_sketch(messages)
        .agg(approx_quantiles(epoch_seconds, probabilities, rank_error=0.1))
        .first()[0]
        or []
    )
    return sum(((epoch_seconds > bound).cast("int") for bound in bounds[:-1]), F.lit(0))

"""Read a landing directory as a stream and run jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripstrata.session import stream_settings
from tripstrata.sources import files, schemas
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.tables import SinkTable

BatchHandler = Callable[[DataFrame, int], object]


def read_landing_stream(lake: Lakehouse, source: str) -> DataFrame:
    """Read a source's landing directory as a stream, using its declared schema."""
    landing_dir = lake.landing(source)
    files.make_folder(lake.spark, landing_dir)
    # The default maxFileAge ignores files over a week older than the newest, which would drop backfilled data.
    reader = lake.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.schema(schemas.SCHEMAS_BY_NAME[source]).parquet(landing_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its sink, checkpoint location and a function that reads the current result.

    The sink is either a table to append to or a `foreachBatch` handler. After a crash, Spark replays
    the last micro-batch with the same id, so the handler must be idempotent.
    `settings` apply only to this stream and do not override values already set on the session.
    """

    stream: DataFrame
    sink: SinkTable | BatchHandler
    checkpoint: str
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. `every` is a trigger interval such as '1 minute'; omit it for `availableNow`."""
        if isinstance(self.sink, SinkTable):
            writer = self.sink.writer(self.stream)
        else:
            writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
                self.sink
            )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with stream_settings(self.stream.sparkSession, self.settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def drain(self) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start().awaitTermination()

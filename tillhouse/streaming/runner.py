"""Read incoming files as a stream and process each micro-batch with ``foreachBatch``."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.files import Location
from tillhouse.runtime import job_settings
from tillhouse.sources.catalog import Source
from tillhouse.sources.csv_exports import CSV_DIALECT
from tillhouse.sources.raw import conform
from tillhouse.storage.schema import TableSpec
from tillhouse.storage.table import BatchId
from tillhouse.storage.warehouse import Warehouse

# By default, Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Inbox:
    """A landing zone for incoming files, laid out as ``<folder>/<source name>/``.

    Files must match their source's declared schema, including ``row_id`` and ``batch_no``. These
    columns distinguish new versions from redelivered rows regardless of file arrival order.

    Attributes:
        file_format: ``parquet`` or ``csv``.
        max_bytes_per_batch: Micro-batch size limit when processing a backlog, such as ``"500g"``.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    max_bytes_per_batch: str | None = None

    def stream(self, source: Source) -> DataFrame:
        """Read the source as a stream, ready for validation. Each file is read once, regardless of age."""
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return self._load(reader, source)

    def rows(self, source: Source) -> DataFrame:
        """Read the source's existing files as a batch DataFrame, ready for validation."""
        return self._load(self.spark.read, source)

    def deliver(self, df: DataFrame, source: Source) -> None:
        """Append rows, unchanged, to the source's directory as new files."""
        writer = (
            df.select(*source.schema.names)
            .write.format(self.file_format)
            .mode("append")
        )
        writer.options(**self._format_options()).save(f"{self.folder}/{source.name}")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, source: Source
    ) -> DataFrame:
        reader = reader.format(self.file_format).options(
            enforceSchema=False, **self._format_options()
        )
        folder = Location(self.spark, self.folder) / source.name
        return conform(reader.schema(source.schema).load(folder.pattern), source)

    def _format_options(self) -> dict:
        return CSV_DIALECT if self.file_format == "csv" else {}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    On restart, Spark replays the unfinished micro-batch with the same ``BatchId``, so ``store``
    must be idempotent, even after a partial run. ``settings`` apply only to this stream and do
    not override values already set on the session.
    """

    rows: DataFrame
    store: Callable[[DataFrame, BatchId], None]
    checkpoint: Location
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID and batch numbers persist for the lifetime of the checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.store(batch_df, BatchId(query_id, batch_number))

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        # A streaming query copies the session configuration when it starts.
        with job_settings(self.rows.sparkSession, self.settings):
            return (
                writer.option("checkpointLocation", self.checkpoint.path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()


def get_or_create_static_lookup(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataFrame:
    """Return a static table for lookups by ``order_id``, materializing it when the stream first starts."""
    table = warehouse.table(TableSpec(f"stream_state/{name}", dict(df.dtypes))).create()
    if not table.version():
        table.overwrite(df.sortWithinPartitions("order_id"))
    return table.read()

"""Result tables that are incrementally updated by a streaming query."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offerlens.schema import OFFER_SCHEMA
from offerlens.sources import files
from offerlens.sources.keyed import KeyedTable
from offerlens.sources.logged import LoggedTable
from offerlens.streaming.feed import Feed


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch from a streaming source. It keeps its ID when replayed after a failure."""

    id: int
    rows: DataFrame
    feed: Feed


class LiveTable:
    """A result table to which a streaming job applies each micro-batch exactly once.

    Subclasses declare the table and override either `aggregate`, to keep state in Spark's state
    store, or `changes`, to use the table itself as state.
    """

    source_schema: StructType = OFFER_SCHEMA
    schema: str
    keys: tuple[str, ...]
    partition: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = self._open(path)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The default is a pass-through."""
        return stream

    def changes(self, batch: MicroBatch) -> DataFrame:
        """Return the rows to upsert for one micro-batch of `aggregate` output."""
        return batch.rows

    def result(self) -> DataFrame:
        """Return the current result for downstream consumers."""
        return self.table.read().drop(self.partition)

    def start(self, config: Feed) -> StreamingQuery:
        """Start the job, or resume it from the configured checkpoint."""
        if self.table.exists() and not files.exists(
            self.spark, f"{config.checkpoint}/offsets"
        ):
            raise ValueError(
                f"{self.table.path} was built with another checkpoint than {config.checkpoint}, "
                "so its rows would be counted twice."
            )
        stream = self.aggregate(config.read(self.spark, self.source_schema))
        return config.start(
            stream, lambda df, batch_id: self._apply(MicroBatch(batch_id, df, config))
        )

    def _open(self, path: str) -> KeyedTable:
        return KeyedTable(self.spark, path, self.schema, self.keys, self.partition)

    def _apply(self, batch: MicroBatch) -> None:
        self.table.recover()
        if self.table.has_batch(batch.id):
            # A replayed batch must still be evaluated for Spark's state store to advance.
            batch.rows.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self.changes(batch), batch.id)


class LoggedLiveTable(LiveTable):
    """A live table that appends each batch's `changes` and combines them on read with `merge`."""

    def merge(self, entries: DataFrame) -> DataFrame:
        """Merge the log entries of consecutive batches. See `LoggedTable`."""
        raise NotImplementedError

    def _open(self, path: str) -> LoggedTable:
        return LoggedTable(self.spark, path, self.schema, self.merge)

    def _apply(self, batch: MicroBatch) -> None:
        if not self.table.has_batch(batch.id):
            self.table.upsert(self.changes(batch), batch.id)

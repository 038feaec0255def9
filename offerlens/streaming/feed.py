"""File sources for Structured Streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offerlens.operators.filters import filter_dates
from offerlens.sources import files, tables


@dataclass(frozen=True)
class Feed:
    """Source, checkpoint and trigger settings for a streaming job.

    `every` is the trigger interval, such as "6 minutes". If it is unset, the job processes all
    available files and stops. `max_files` limits the files per micro-batch, taking the oldest first.
    """

    source: str
    checkpoint: str
    every: str | None = None
    max_files: int | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source directory recursively as a stream with an explicit schema."""
        tables.require_table(spark, self.source)
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        # By default, Spark ignores files copied in with a modification time over a week old.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.format(self.file_format).load(self.source)

    def read_days(
        self, spark: SparkSession, schema: StructType, dates: list[date]
    ) -> DataFrame:
        """Batch-read the given UTC dates, including rows the stream has not processed yet.

        Date-partitioned sources are pruned to the matching partitions before files are listed.
        Other sources rely on file statistics for data skipping.
        """
        date_partitions = {f"snapshot_date={day}" for day in dates}
        names = [
            name
            for name in files.list_folder(spark, self.source)
            if name[0] not in "_."
        ]
        is_date_partitioned = all(name.startswith("snapshot_date=") for name in names)
        paths = [
            f"{self.source}/{name}"
            for name in names
            if is_date_partitioned and name in date_partitions
        ]
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return filter_dates(
            reader.format(self.file_format).load(paths or self.source), dates
        )

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last is replayed after a failure."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

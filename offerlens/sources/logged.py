"""Log-structured tables that append changes and merge them by key on read."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlens.sources import files, tables

SEGMENTS_PER_MERGE = 16

_SEGMENT_NAME = re.compile(r"(\d+)-(\d+)")


class LoggedTable:
    """A single-writer, merge-on-read table whose write cost scales with the batch size.

    Batch n is committed as the Parquet segment `n-n` with a single rename. Compaction is tiered:
    the segments of every 16 batches are merged into one, then those of every 256, and so on. Each
    row is therefore rewritten only a few times, and a read opens a few dozen segments.

    `merge` receives the rows of consecutive segments, with a `segment` column that increases over
    time, and returns the merged rows. Segments superseded by compaction are deleted if this
    instance wrote them. Otherwise, they are ignored until they are cleaned up externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self._merge = merge
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: dict[range, files.ScratchFolder] = {}

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return bool(self._segments())

    def read(self) -> DataFrame:
        """Read the merged table, or return an empty DataFrame before the first batch."""
        return self._merge(self.entries()).select(self._schema.names)

    def entries(self, since_batch: int = 0) -> DataFrame:
        """Read the unmerged log entries. Filters on them are pushed down to the Parquet scan."""
        schema = StructType(list(self._schema)).add("segment", "long")
        paths = [
            self._folder(segment)
            for segment in self._segments()
            if segment.start >= since_batch
        ]
        if not paths:
            return tables.empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` has been committed."""
        return batch_id < self._next_batch()

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append changes under `batch_id` (default: the next ID), compacting when due."""
        batch_id = self._next_batch() if batch_id is None else batch_id
        self._publish(rows, range(batch_id, batch_id + 1))
        num_batches = 1
        while (batch_id + 1) % (num_batches * SEGMENTS_PER_MERGE) == 0:
            num_batches *= SEGMENTS_PER_MERGE
        if num_batches > 1:
            self._compact(range(batch_id + 1 - num_batches, batch_id + 1))

    def _compact(self, batch_ids: range) -> None:
        superseded = [
            segment for segment in self._written if segment.start in batch_ids
        ]
        self._publish(self._merge(self.entries(batch_ids.start)), batch_ids)
        for segment in superseded:
            self._written.pop(segment).remove()

    def _publish(self, rows: DataFrame, batch_ids: range) -> None:
        segment_dir = files.ScratchFolder(self.spark, f"{self.path}/_draft")
        rows.selectExpr(
            *self._schema.names, f"{batch_ids[-1]}L AS segment"
        ).write.parquet(segment_dir.path)
        segment_dir.publish_as(self._folder(batch_ids))
        self._written[batch_ids] = segment_dir

    def _segments(self) -> list[range]:
        """Return the batch ID range of each segment that has not been superseded, oldest first."""
        matches = map(_SEGMENT_NAME.fullmatch, files.list_folder(self.spark, self.path))
        segments = [
            range(int(match[1]), int(match[2]) + 1) for match in matches if match
        ]
        active_segments = []
        for segment in sorted(
            segments, key=lambda segment: (segment.start, -segment.stop)
        ):
            if not active_segments or segment.start >= active_segments[-1].stop:
                active_segments.append(segment)
        return active_segments

    def _next_batch(self) -> int:
        return max((segment.stop for segment in self._segments()), default=0)

    def _folder(self, batch_ids: range) -> str:
        return f"{self.path}/{batch_ids[0]:09}-{batch_ids[-1]:09}"

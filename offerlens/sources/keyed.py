"""Upserts into a plain, partitioned Parquet table."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerlens.operators.joins import null_safe_join_condition
from offerlens.session import materialize
from offerlens.sources import files, tables


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, copy-on-write table with upserts by key, readable by any Parquet reader.

    An upsert rewrites only the affected partitions. All of them are fully staged before any is
    overwritten, so an interrupted upsert can be recovered. A commit marker per batch lets a
    restarted stream skip batches it has already applied.

    The partition column must be determined by the keys. This suits tables where a batch updates a
    large share of a few partitions. Use `LoggedTable` for updates spread across all partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: tuple[str, ...]
    partition: str

    def exists(self) -> bool:
        """Return whether anything has been written to the table."""
        return bool(files.list_folder(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first upsert."""
        return tables.read_or_empty(self.spark, self.path, self.schema)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union `df` with existing rows that match its keys, keeping the columns of `df`."""
        if not self.exists():
            return df
        df = materialize(df)
        existing_df = tables.prune_partitions(self.read(), df, self.partition)
        matched_df = existing_df.join(
            df, null_safe_join_condition(existing_df, df, self.keys), "left_semi"
        )
        return df.unionByName(matched_df.select(df.columns))

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether the upsert for `batch_id` has been committed."""
        return files.exists(self.spark, f"{self.path}/_applied/{batch_id}")

    def recover(self) -> None:
        """Finish an upsert that was stopped after staging. A writer calls this before it reads."""
        for name in files.list_folder(self.spark, f"{self.path}/_staged"):
            batch_id = name.rpartition(".")[0]
            staging_path = f"{self.path}/_staged/{name}"
            if files.exists(
                self.spark, f"{staging_path}/_READY"
            ) and not self.has_batch(batch_id):
                self._publish(staging_path, batch_id)

    def upsert(self, df: DataFrame, batch_id: int | str | None = None) -> None:
        """Upsert `df`, replacing all existing rows with matching keys."""
        batch_id = uuid.uuid4().hex if batch_id is None else batch_id
        if not files.exists(self.spark, self.path):
            self._create(df, batch_id)
            return
        df = materialize(df)
        existing_df = tables.prune_partitions(self.read(), df, self.partition)
        unchanged_df = existing_df.join(
            df, null_safe_join_condition(existing_df, df, self.keys), "left_anti"
        )
        staging_dir = files.ScratchFolder(self.spark, f"{self.path}/_staged/{batch_id}")
        unchanged_df.unionByName(df).write.parquet(staging_dir.path)
        files.touch(self.spark, f"{staging_dir.path}/_READY")
        self._publish(staging_dir.path, batch_id)
        staging_dir.remove()

    def _create(self, df: DataFrame, batch_id: int | str) -> None:
        staging_dir = files.ScratchFolder(self.spark, self.path.rstrip("/"))
        # The union aligns the column order and runs the write in the table's own session. A stateful
        # stream's session has adaptive query execution disabled and would write many small files.
        output_df = tables.rebalance_by_partition(
            self.read().unionByName(df), self.partition
        )
        output_df.write.partitionBy(self.partition).parquet(staging_dir.path)
        files.touch(self.spark, f"{staging_dir.path}/_applied/{batch_id}")
        staging_dir.publish_as(self.path)

    def _publish(self, staging_path: str, batch_id: int | str) -> None:
        staged_df = tables.read_table(self.spark, staging_path, self.schema)
        tables.replace_partitions(staged_df, self.path, [self.partition])
        files.touch(self.spark, f"{self.path}/_applied/{batch_id}")

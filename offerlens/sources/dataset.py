"""Access to a dataset directory that stores the marketplace tables as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offerlens import schema
from offerlens.sources.history import read_offers
from offerlens.sources.tables import read_table


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a dataset directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{table_name}.parquet"

    def offers(self) -> DataFrame:
        """Read the offer snapshot history."""
        return read_offers(self.spark, self.path("offers_raw"))

    def incoming(self) -> DataFrame:
        """Read the incoming batch of snapshots to append to the history."""
        return read_offers(self.spark, self.path("offers_incoming"))

    def polls(self) -> DataFrame:
        """Read landed polls and their search responses."""
        return read_table(self.spark, self.path("polls"), schema.POLL_SCHEMA)

    def payloads(self) -> DataFrame:
        """Read raw offer payloads, one JSON string per offer."""
        return read_table(
            self.spark, self.path("offer_payloads"), schema.PAYLOAD_SCHEMA
        )

    def requests(self) -> DataFrame:
        """Read consumer requests for cohort market data."""
        return read_table(
            self.spark, self.path("market_requests"), schema.REQUEST_SCHEMA
        )

    def search_specs(self) -> DataFrame:
        """Read saved search specifications."""
        return read_table(
            self.spark, self.path("search_specs"), schema.SEARCH_SPEC_SCHEMA
        )

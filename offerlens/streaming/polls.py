"""Streaming jobs that ingest incoming polls and compute poll health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offerlens.functions import utc
from offerlens.functions.columns import named_columns
from offerlens.jobs.collector import Collector
from offerlens.operators.responses import validate_responses
from offerlens.schema import POLL_SCHEMA
from offerlens.streaming.feed import Feed
from offerlens.streaming.live import LiveTable


def start_collector(spark: SparkSession, config: Feed, table: str) -> StreamingQuery:
    """Start a streaming query that writes incoming polls to the snapshot table.

    The collector's ledger deduplicates redelivered polls and replayed batches, however late
    they arrive, so the query itself is stateless and needs no watermark.
    """
    collector = Collector(spark, table)
    return config.start(
        config.read(spark, POLL_SCHEMA), lambda polls, _: collector.store(polls)
    )


class PollHealth(LiveTable):
    """Counts of throttled, failed, malformed and valid responses per hour and search state.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every response
    key. Response bodies are not stored.
    """

    source_schema = POLL_SCHEMA
    schema = (
        "hour_start timestamp, source_state string, responses bigint, throttled bigint, "
        "http_failures bigint, malformed bigint, valid_responses bigint, failure_rate double, "
        "date date"
    )
    keys = ("hour_start", "source_state")
    partition = "date"

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            validate_responses(stream)
            .dropDuplicates(["poll_id", "response_no"])
            .groupBy(utc.hour_start().alias("hour_start"), "source_state")
            .agg(
                *named_columns(
                    responses="count(*)",
                    throttled="count_if(status = 429)",
                    http_failures="count_if(error = 'http_status' AND NOT status <=> 429)",
                    malformed="count_if(error <> 'http_status')",
                    valid_responses="count_if(error IS NULL)",
                    failure_rate="count(error) / count(*)",
                )
            )
            .withColumn("date", utc.to_utc_date("hour_start"))
        )

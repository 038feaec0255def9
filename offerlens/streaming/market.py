"""Live market views that support out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, rank, try_divide, when, window

from offerlens.functions import market, utc
from offerlens.functions.columns import named_columns
from offerlens.operators.filters import filter_cohort, latest_ts_literal
from offerlens.schema import COHORT
from offerlens.sources.tables import hash_bucket
from offerlens.streaming.live import MicroBatch, LiveTable


class HourlyUtilization(LiveTable):
    """Occupancy per cohort and calendar hour.

    By default, every window accepts late rows indefinitely, keeping two counters in state per
    cohort and hour. A `watermark` such as "7 days" bounds that state. Rows older than the watermark
    must then be backfilled with `hourly_utilization`.
    """

    schema = (
        "gpu_name string, num_gpus int, hour_start timestamp, rented_count bigint, "
        "available_count bigint, occupancy double, date date"
    )
    keys = (*COHORT, "hour_start")
    partition = "date"

    def __init__(
        self, spark: SparkSession, path: str, watermark: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.watermark = watermark

    def aggregate(self, stream: DataFrame) -> DataFrame:
        if self.watermark:
            stream = stream.withWatermark("ts", self.watermark)
        return (
            filter_cohort(stream)
            .groupBy(*COHORT, window("ts", "1 hour"))
            .agg(*market.state_counts())
            .select(
                *COHORT,
                *named_columns(hour_start="window.start"),
                "rented_count",
                "available_count",
                *named_columns(
                    occupancy=market.occupancy(), date=utc.to_utc_date("window.start")
                ),
            )
        )


class RollingUtilization(LiveTable):
    """Occupancy and mean price per GPU model and region, over six-hour windows that slide hourly.

    Each batch is pre-aggregated by hour before being exploded into windows, because a sliding
    `window` would copy every input row six times. The partial sums are then added to the stored
    totals.
    """

    window_hours = 6

    schema = (
        "gpu_name string, geolocation string, window_start timestamp, window_end timestamp, "
        "rented_count bigint, available_count bigint, occupancy double, avg_price double, "
        "priced_rows bigint, price_sum double, date date"
    )
    keys = ("gpu_name", "geolocation", "window_start")
    partition = "date"

    def changes(self, batch: MicroBatch) -> DataFrame:
        partial_aggregates = (
            batch.rows.groupBy(
                "gpu_name", "geolocation", utc.hour_start().alias("hour")
            )
            .agg(
                *market.state_counts(),
                *named_columns(
                    priced_rows="count(dph_total_usd)", price_sum="sum(dph_total_usd)"
                ),
            )
            .selectExpr(
                "*", f"explode(sequence(0, {self.window_hours - 1})) AS hours_in"
            )
            .withColumn(
                "window_start", utc.add_seconds("hour", f"-{utc.HOUR} * hours_in")
            )
            .withColumn("date", utc.to_utc_date("window_start"))
            .drop("hour", "hours_in")
        )
        return (
            self.table.with_stored(partial_aggregates)
            .groupBy(*self.keys, "date")
            .agg(
                *market.summed_state_counts(),
                *named_columns(
                    priced_rows="sum(priced_rows)", price_sum="sum(price_sum)"
                ),
            )
            .withColumns(
                {
                    "window_end": utc.add_seconds(
                        "window_start", self.window_hours * utc.HOUR
                    ),
                    "occupancy": market.occupancy(),
                    "avg_price": try_divide("price_sum", "priced_rows"),
                }
            )
        )

    def result(self) -> DataFrame:
        return super().result().drop("priced_rows", "price_sum")


class LatestMarket(LiveTable):
    """Supply, occupancy and minimum price from each cohort's latest snapshot.

    A newer snapshot replaces the stored one, additional rows for the same snapshot are merged into
    it, and older snapshots are ignored.
    """

    schema = (
        "gpu_name string, num_gpus int, ts timestamp, rented_count bigint, "
        "available_count bigint, occupancy double, min_price double, bucket int"
    )
    keys = COHORT
    partition = "bucket"

    def changes(self, batch: MicroBatch) -> DataFrame:
        ask_price = when(
            expr("availability_state = 'available'"), market.price_per_gpu()
        )
        snapshots = (
            filter_cohort(batch.rows)
            .groupBy(*COHORT, "ts")
            .agg(*market.state_counts(), *named_columns(min_price=F.min(ask_price)))
            .withColumn("bucket", hash_bucket("gpu_name"))
        )
        return (
            self.table.with_stored(snapshots)
            .withColumn(
                "age", rank().over(Window.partitionBy(*COHORT).orderBy(desc("ts")))
            )
            .filter("age = 1")
            .groupBy(*COHORT, "ts", "bucket")
            .agg(
                *market.summed_state_counts(),
                *named_columns(min_price="min(min_price)"),
            )
            .withColumn("occupancy", market.occupancy())
        )

    def result(self) -> DataFrame:
        """Compute `is_current` on read, so a new snapshot only rewrites its own cohorts."""
        cohorts = super().result()
        return cohorts.withColumn("is_current", col("ts") == latest_ts_literal(cohorts))

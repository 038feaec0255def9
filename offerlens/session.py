"""Spark session setup and shared storage for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and readability, not results.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so filters on ts skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("offerlens").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="offerlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for one run under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so the result survives executor loss."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # Checkpoints inherit their plan's size estimate, and joins multiply estimates. In a loop the
    # digit count would grow exponentially until planning stalls, so drop oversized estimates.
    spark = df.sparkSession
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)

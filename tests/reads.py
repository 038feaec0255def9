"""Collect Parquet scan metrics from Spark jobs, including eager steps and subqueries."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRICS = {"number of files read": "files", "number of output rows": "rows"}


@contextmanager
def parquet_reads(spark: SparkSession, column: str = "") -> Iterator[Counter]:
    """Yield a counter of the `files` and `rows` read by scans of `column`, populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_execution_ids() -> set[int]:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 60), 60
        )
        return {execution.executionId() for execution in as_java(executions)}

    totals = Counter()
    baseline_id = max(get_recent_execution_ids(), default=-1)
    scan_metrics = {}
    yield totals
    for execution_id in (
        recent_id for recent_id in get_recent_execution_ids() if recent_id > baseline_id
    ):
        raw_metrics = dict(
            entry.split(" -> ", 1)
            for entry in _scala_map_entries(status_store.executionMetrics(execution_id))
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and column in node.desc():
                for metric in as_java(node.metrics()):
                    if (
                        metric.name() in _METRICS
                        and (accumulator_id := str(metric.accumulatorId()))
                        in raw_metrics
                    ):
                        scan_metrics[accumulator_id] = _METRICS[metric.name()], int(
                            raw_metrics[accumulator_id].replace(",", "")
                        )
    for name, value in scan_metrics.values():
        totals[name] += value


def _scala_map_entries(scala_map) -> list[str]:
    return list(filter(None, scala_map.mkString("\0").split("\0")))

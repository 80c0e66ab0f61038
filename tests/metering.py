"""Collect Spark read and shuffle metrics for a block of code by parsing its event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import configured


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    most_rows_into_a_task: int = 0
    broadcast_stages: int = 0
    scanned_locations: list[str] = field(default_factory=list)

    def scans_of(self, table: str) -> int:
        return sum(table in location for location in self.scanned_locations)


@contextmanager
def metered(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics for the enclosed block. They are only populated once the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir, configured(
        spark, {"spark.sql.maxMetadataStringLength": 2_000}
    ):
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        _accumulate_metrics(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines()), metrics
        )


def _accumulate_metrics(events: Iterator[dict], metrics: ExecutionMetrics) -> None:
    scan_locations, updated_counters = {}, set()
    for event in events:
        if "sparkPlanInfo" in event:
            scan_locations |= _get_scan_row_counters(event["sparkPlanInfo"])
        if event["Event"] == "SparkListenerStageCompleted":
            metrics.broadcast_stages += "BroadcastExchange" in event["Stage Info"][
                "RDD Info"
            ][0].get("Scope", "")
        if task_metrics := event.get("Task Metrics"):
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_rows_into_a_task = max(
                metrics.most_rows_into_a_task, shuffle_rows_read
            )
            updated_counters.update(
                {
                    (counter["ID"], event["Stage ID"])
                    for counter in event["Task Info"]["Accumulables"]
                }
            )
    metrics.scanned_locations = [
        scan_locations[counter_id]
        for counter_id, _ in updated_counters
        if counter_id in scan_locations
    ]


def _get_scan_row_counters(node: dict) -> dict[int, str]:
    scan_locations = {}
    if location := node["metadata"].get("Location"):
        scan_locations = {
            m["accumulatorId"]: location
            for m in node["metrics"]
            if m["name"] == "number of output rows"
        }
    for child in node["children"]:
        scan_locations |= _get_scan_row_counters(child)
    return scan_locations

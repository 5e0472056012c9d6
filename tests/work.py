"""Collect Spark execution metrics from an event log."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Rows read (from files or caches), shuffled and written across all tasks, plus the physical plan operators."""

    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_received: int = 0
    operators: set[str] = field(default_factory=set)


@contextmanager
def recorded_work(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Write an event log of the enclosed jobs to `folder`. The yielded metrics are populated when the block exits."""
    sc = spark.sparkContext
    log_name = f"work-{uuid.uuid4().hex}"
    metrics = ExecutionMetrics()
    scala_sc, jvm = sc._jsc.sc(), sc._jvm
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        scala_sc.hadoopConfiguration(),
    )
    scala_sc.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        scala_sc.listenerBus().waitUntilEmpty(60_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as log_file:
        for event in map(json.loads, log_file):
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                shuffle_rows_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.most_rows_received = max(
                    metrics.most_rows_received, shuffle_rows_read
                )
            nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
            for node in nodes:
                metrics.operators.add(node["nodeName"])
                nodes += node["children"]

"""Helpers for reading task metrics from a Spark event log captured during a single job."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def collect_task_end_events(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run a job with event logging to `log_dir` and return its task-end events."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event for event in events if event["Event"] == "SparkListenerTaskEnd"]


def count_rows_read(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run a job and count the rows its tasks read from files."""
    task_events = collect_task_end_events(spark, log_dir, job)
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"] for event in task_events
    )


def assert_writes_without_sorting(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> None:
    """Assert that a job writes rows and that no write task sorts them first."""
    write_task_metrics = [
        {metric.get("Name") for metric in event["Task Info"]["Accumulables"]}
        for event in collect_task_end_events(spark, log_dir, job)
        if event["Task Metrics"]["Output Metrics"]["Records Written"]
    ]
    assert write_task_metrics
    assert not any("sort time" in metric_names for metric_names in write_task_metrics)

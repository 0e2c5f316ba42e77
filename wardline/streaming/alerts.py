"""Alerts emitted continuously as runs, snapshots and triage requests arrive.

Each source is one streaming query of Spark's own stateful operators. The state remembers the ids that were seen:
one alert is emitted for each run, snapshot and request, in whatever order rows arrive and however often they
are sent. The results go to Parquet sinks that take in each micro-batch exactly once, so a stop and restart neither loses
nor repeats an alert. A micro-batch costs what it brings; earlier alerts are never read.

- A run alerts once it has both a start and a failed finish; a later success doesn't withdraw the alert.
- A triage alert names the patient's id, and these ids number a day's requests in order of time. A late
  request moves the numbers behind it, so the sink keeps request ids and the patient's id is looked up on reading.

State grows with the number of ids. On long streams keep it outside the JVM's heap with
``ROCKSDB_CONF`` in the session's settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.operators import alerts as A
from wardline.operators import triage as T

ROCKSDB_CONF = {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
RUNS, QUALITY, TRIAGE = "runs", "quality", "triage"
ALERT_SCHEMA = "alert_type string, severity string, source string, source_id string, created_at timestamp"
REQUEST_SCHEMA = "request_id long, received_at timestamp, level string"


def failed_runs(events: DataFrame) -> DataFrame:
    """One alert per run with a start and a failed finish."""
    c = F.col
    starts = events.filter(c("event") == "start").dropDuplicates(["run_id"]).select(
        c("run_id").alias("id"), c("event_at").alias("started_at"), "trigger_type")
    failures = events.filter((c("event") == "finish") & (c("status") == "failed")).dropDuplicates(["run_id"]).select(
        c("run_id").alias("failed_id"), "status", "error_message")
    return A.run_failed(starts.join(failures, c("id") == c("failed_id"))).select(*A.FEED_COLUMNS)


def low_quality(snapshots: DataFrame, threshold: float) -> DataFrame:
    """One alert per snapshot above the threshold."""
    return A.data_quality_low(snapshots, threshold).dropDuplicates(["snapshot_id"]).select(*A.FEED_COLUMNS)


def triaged_requests(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Every valid request once, with its level."""
    valid = T.validate_intake(requests, as_of).filter(F.col("valid"))
    return T.score(T.with_age(valid)).select("request_id", "received_at", "level").dropDuplicates(["request_id"])


def start(runs: DataFrame, snapshots: DataFrame, requests: DataFrame, root: str, checkpoint: str, as_of: dt.date,
          threshold: float = A.DEFAULT_THRESHOLD, every: str | None = None) -> list[StreamingQuery]:
    """Start the three queries; what they emit is read by ``emitted``.

    Without ``every`` they end once everything that has arrived is taken in; with an interval they go on.
    """
    queries = []
    for kind, rows in ((RUNS, failed_runs(runs)), (QUALITY, low_quality(snapshots, threshold)),
                       (TRIAGE, triaged_requests(requests, as_of))):
        writer = (rows.writeStream.format("parquet").option("path", f"{root.rstrip('/')}/{kind}")
                  .option("checkpointLocation", f"{checkpoint}/{kind}"))
        queries.append((writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start())
    return queries


def emitted(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far; triage alerts carry the ids that all requests so far give their patients."""
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(*(f"{root.rstrip('/')}/{kind}" for kind in (RUNS, QUALITY)))
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(f"{root.rstrip('/')}/{TRIAGE}")
    status = F.when(F.col("refused"), "refused").otherwise("registered")
    patients = T.assign_ids(requests).select(
        status.alias("status"), "level", F.col("triage_id").alias("external_id"), F.col("received_at").alias("triaged_at"),
        F.lit(None).alias("reasons"), F.lit(None).alias("name"))
    return alerts.unionByName(A.triage_severe(patients).select(*A.FEED_COLUMNS))

"""Alerts derived from runs, quality snapshots and severe triage.

Alerts are never stored: they are a view, a union of three filters. The
feed's order is by severity rank, then newest first, then source id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.timewindow import within
from wardline.operators.numbering import number_within

# Severity order of the feed, most severe first.
SEVERITIES = ("critical", "high", "medium", "low")
DEFAULT_THRESHOLD = 0.10
NO_ERROR_TEXT = "no error message"
FEED_COLUMNS = ("alert_type", "severity", "source", "source_id", "created_at")


def run_failed(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """One high alert per failed run, at its start time."""
    c = F.col
    detail = F.coalesce(F.nullif(c("error_message"), F.lit("")), F.lit(NO_ERROR_TEXT))
    return (ledger.filter(c("status") == "failed")
            .select(F.lit("pipeline_failed").alias("alert_type"), F.lit("high").alias("severity"),
                    F.lit("pipeline_runs").alias("source"), c("id").alias("source_id"),
                    c("started_at").alias("created_at"), "trigger_type",
                    detail.alias("detail"))
            .filter(within(c("created_at"), start, end)))


def data_quality_low(snapshots: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     start=None, end=None) -> DataFrame:
    """One medium alert per snapshot with a rejection rate strictly above threshold."""
    c = F.col
    limit = F.lit(float(threshold)).cast("double")
    return (snapshots.filter(c("rejection_rate") > limit)
            .select("snapshot_id", F.lit("data_quality_low").alias("alert_type"),
                    F.lit("medium").alias("severity"),
                    F.lit("data_quality_summary").alias("source"),
                    F.concat_ws(":", c("pipeline_run_id"), c("dimension")).alias("source_id"),
                    c("recorded_at").alias("created_at"), "dimension", "rejection_rate",
                    "rejected", "total", limit.alias("threshold"))
            .filter(within(c("created_at"), start, end)))


def triage_severe(registered: DataFrame, start=None, end=None) -> DataFrame:
    """One critical alert per registered patient triaged grave."""
    c = F.col
    return (registered.filter((c("status") == "registered") & (c("level") == "grave"))
            .select(F.lit("triage_severe").alias("alert_type"), F.lit("critical").alias("severity"),
                    F.lit("patients.triage").alias("source"), c("external_id").alias("source_id"),
                    c("triaged_at").alias("created_at"), "reasons", "name")
            .filter(within(c("created_at"), start, end)))


def severity_rank(col):
    rank = None
    for i, name in enumerate(SEVERITIES):
        rank = F.when(col == name, F.lit(i)) if rank is None else rank.when(col == name, F.lit(i))
    return rank.otherwise(F.lit(len(SEVERITIES)))


def union_alerts(ledger: DataFrame, snapshots: DataFrame, registered: DataFrame,
                 threshold: float = DEFAULT_THRESHOLD, start=None, end=None) -> DataFrame:
    """All alerts with the feed's columns, unordered."""
    parts = [run_failed(ledger, start, end), data_quality_low(snapshots, threshold, start, end),
             triage_severe(registered, start, end)]
    out = parts[0].select(*FEED_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(*FEED_COLUMNS))
    return out


def feed(alerts: DataFrame, severity: str | None = None) -> DataFrame:
    """Alerts in feed order, optionally of one severity."""
    c = F.col
    if severity is not None:
        if severity not in SEVERITIES:
            raise ValueError(f"unknown severity {severity!r}")
        alerts = alerts.filter(c("severity") == severity)
    return alerts.orderBy(severity_rank(c("severity")), F.desc("created_at"), F.asc("source_id"))


def incidents(ledger: DataFrame, snapshots: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Unbroken series of failed runs, and of low-quality snapshots of a dimension, as one row each.

    The finished runs and each dimension's snapshots are sequences in time. An alert's place in its sequence less its
    place among the alerts there is the number of good rows before it, which all alerts of one incident share. Both
    places come from range-partitioned numbering, so no sequence lies in one task.
    """
    c = F.col
    runs = ledger.filter(c("finished_at").isNotNull()).select(
        F.lit("pipeline_runs").alias("source"), F.lit("high").alias("severity"), F.lit(None).cast("string").alias("dimension"),
        c("finished_at").alias("at"), F.lit(None).cast("long").alias("snapshot_id"), c("id"), (c("status") == "failed").alias("alert"))
    quality = snapshots.select(
        F.lit("data_quality_summary").alias("source"), F.lit("medium").alias("severity"), "dimension", c("recorded_at").alias("at"),
        "snapshot_id", c("snapshot_id").cast("string").alias("id"), (c("rejection_rate") > F.lit(float(threshold))).alias("alert"))
    sequence = ["source", "dimension"]
    placed = number_within(runs.unionByName(quality), sequence, ["at", "snapshot_id", "id"], "place")
    alerts = number_within(placed.filter("alert"), sequence, ["place"], "nth")
    found = alerts.groupBy(*sequence, "severity", (c("place") - c("nth")).alias("good_before")).agg(
        F.min_by("id", "place").alias("first_id"), F.min("at").alias("opened_at"), F.max("at").alias("last_alert_at"),
        (F.max("place") + 1).alias("next"), F.count("*").alias("alerts"))
    after = placed.filter(~F.coalesce("alert", F.lit(False))).select(
        c("source").alias("_source"), c("dimension").alias("_dimension"), c("place").alias("next"), c("at").alias("closed_at"))
    same = [c("source") == c("_source"), c("dimension").eqNullSafe(c("_dimension")), found["next"] == after["next"]]
    return found.join(after, same, "left").select(
        "source", "severity", "dimension", "first_id", "opened_at", "last_alert_at", "closed_at", "alerts")

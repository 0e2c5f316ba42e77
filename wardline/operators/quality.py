"""Views over the append-only quality snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.timewindow import utc_day

MEASURES = ("total", "valid", "rejected", "rejection_rate")
RELEVANT_MIN_TOTAL = 100


def latest_snapshot_of_last_run(snapshots: DataFrame) -> DataFrame:
    """Every snapshot of the run whose snapshot was recorded last, by dimension.

    The run id is a scalar subquery (one global max_by), so the filter is a
    narrow scan rather than a join.
    """
    c = F.col
    last_run = snapshots.agg(
        F.max_by(c("pipeline_run_id"), F.struct(c("recorded_at"), c("pipeline_run_id")))).scalar()
    return (snapshots.filter(c("pipeline_run_id") == last_run)
            .select("pipeline_run_id", "dimension", *MEASURES, "recorded_at")
            .orderBy("dimension", "recorded_at"))


def latest_per_day_and_dimension(snapshots: DataFrame) -> DataFrame:
    """For each UTC day and dimension, the measures of the last snapshot that day."""
    c = F.col
    last = F.max_by(F.struct(*[c(m) for m in MEASURES], c("recorded_at")),
                    F.struct(c("recorded_at"), c("snapshot_id")))
    return (snapshots.groupBy(utc_day(c("recorded_at")).alias("day"), "dimension")
            .agg(last.alias("_s"))
            .select("day", "dimension", *[c(f"_s.{m}").alias(m) for m in MEASURES],
                    c("_s.recorded_at").alias("recorded_at")))


def relevant_trend(snapshots: DataFrame, min_total: int = RELEVANT_MIN_TOTAL) -> DataFrame:
    """Snapshots with total > min_total, the latest per dimension marked.

    The latest ids come from a per-dimension aggregate (a handful of rows),
    joined back on the snapshot id.
    """
    c = F.col
    relevant = snapshots.filter(c("total") > F.lit(min_total))
    latest = relevant.groupBy("dimension").agg(
        F.max_by(c("snapshot_id"), F.struct(c("recorded_at"), c("snapshot_id"))).alias("snapshot_id")
    ).select("snapshot_id", F.lit(True).alias("_latest"))
    return (relevant.join(latest, "snapshot_id", "left")
            .select("snapshot_id", "dimension", "recorded_at", "total", "rejection_rate",
                    F.coalesce(c("_latest"), F.lit(False)).alias("is_latest"))
            .orderBy("dimension", "recorded_at", "snapshot_id"))

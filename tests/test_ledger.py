"""Run ledger folding and the views over it, on events built here (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import alerts as A

SCHEMA = ("run_id string, event string, trigger_type string, event_at timestamp, status string, "
          "records_processed int, records_rejected int, images_processed int, error_message string")
T0 = dt.datetime(2025, 6, 1, 8, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def naive(minutes):
    """The same instant as collected from a UTC session (no tzinfo)."""
    return at(minutes).replace(tzinfo=None)


def events(spark):
    rows = [
        ("a", "start", "manual", at(0), "running", 0, 0, 0, None),
        ("a", "finish", None, at(5), "failed", 10, None, None, "ValueError: boom"),
        ("a", "finish", None, at(9), "success", None, 3, None, None),
        ("a", "finish", None, at(9), "success", None, 3, None, None),
        ("b", "finish", None, at(2), "failed", 1, 1, 1, ""),
        ("b", "start", "e2e-test", at(1), "running", 0, 0, 0, None),
        ("c", "start", "watcher", at(3), "running", 0, 0, 0, None),
        ("ghost", "finish", None, at(4), "success", 5, 5, 5, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_alert_threshold_is_strict(spark):
    snaps = spark.createDataFrame(
        [(1, "r", "patients", 100, 90, 10, 0.10, at(0)), (2, "r", "admissions", 100, 89, 11, 0.11, at(0))],
        "snapshot_id long, pipeline_run_id string, dimension string, total int, valid int, "
        "rejected int, rejection_rate double, recorded_at timestamp")
    got = A.data_quality_low(snaps).select("snapshot_id", "source_id").collect()
    assert [(r.snapshot_id, r.source_id) for r in got] == [(2, "r:admissions")]
    assert A.data_quality_low(snaps, 0.105).filter(F.col("snapshot_id") == 1).isEmpty()

"""Alerts of late, repeated and contradicting rows. All rows are made up for the tests."""

import datetime as dt
import tempfile

from wardline.streaming import alerts

DAY = dt.datetime(2025, 3, 1, 12)
AS_OF = dt.date(2026, 1, 1)
EVENTS = ("run_id string, event string, trigger_type string, event_at timestamp, status string, records_processed int, "
          "records_rejected int, images_processed int, error_message string")
SNAPSHOTS = ("snapshot_id long, pipeline_run_id string, dimension string, total int, valid int, rejected int, "
             "rejection_rate double, recorded_at timestamp")


def event(run, kind, status, minute):
    return (run, kind, "manual" if kind == "start" else None, DAY + dt.timedelta(minutes=minute), status, 0, 0, 0, None)


class Feed:
    """Tables that grow between the runs of the alert stream."""

    def __init__(self, spark, requests_like):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="wardline-alerts-", dir="/tmp")
        self.schemas = {"runs": EVENTS, "snapshots": SNAPSHOTS, "requests": requests_like}
        for name in self.schemas:
            self.add(name, [])

    def add(self, name, rows):
        self.spark.createDataFrame(rows, self.schemas[name]).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def run(self):
        streams = []
        for name in self.schemas:
            schema = self.spark.read.parquet(f"{self.root}/{name}").schema
            streams.append(self.spark.readStream.schema(schema).parquet(f"{self.root}/{name}"))
        for query in alerts.start(*streams, f"{self.root}/out", f"{self.root}/checkpoint", AS_OF):
            query.awaitTermination()
        return sorted((r.alert_type, r.source_id, r.created_at) for r in alerts.emitted(self.spark, f"{self.root}/out").collect())


def test_each_id_alerts_once_in_any_order(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/triage_requests.parquet").schema
    severe = dict.fromkeys(schema.names) | {"name": "Ana", "gender": "F", "age": 50, "symptoms": [], "risk_factors": [],
                                            "vital_signs": (37.0, 70, 80, 16, 120)}

    def request(number, minute):
        return tuple((severe | {"request_id": number, "received_at": DAY + dt.timedelta(minutes=minute)})[n] for n in schema.names)

    def minute(n):
        return DAY + dt.timedelta(minutes=n)

    feed = Feed(spark, schema)
    # A failure before its start, a failure then mended, a failure without a start; two snapshots of one run at one time.
    feed.add("runs", [event("late", "finish", "failed", 5), event("mended", "start", "running", 1), event("mended", "finish", "failed", 2),
                      event("lost", "finish", "failed", 3), event("good", "start", "running", 0), event("good", "finish", "success", 9)])
    feed.add("snapshots", [(1, "r", "images", 200, 100, 100, 0.5, DAY), (2, "r", "images", 200, 100, 100, 0.5, DAY), (3, "r", "images", 10, 9, 1, 0.1, DAY)])
    feed.add("requests", [request(1, 10), request(2, 20), request(2, 20)])
    low = [("data_quality_low", "r:images", DAY)] * 2
    assert feed.run() == [*low, ("pipeline_failed", "mended", minute(1)),
                          ("triage_severe", "TRIAGE-20250301-0001", minute(10)), ("triage_severe", "TRIAGE-20250301-0002", minute(20))]
    feed.add("runs", [event("mended", "finish", "success", 8), event("mended", "finish", "failed", 7), event("late", "start", "running", 4)])
    feed.add("snapshots", [(2, "r", "images", 200, 100, 100, 0.5, DAY)])
    feed.add("requests", [request(1, 10), request(3, 15)])
    want = [*low, ("pipeline_failed", "late", minute(4)), ("pipeline_failed", "mended", minute(1)),
            *(("triage_severe", f"TRIAGE-20250301-000{i}", minute(m)) for i, m in ((1, 10), (2, 15), (3, 20)))]
    assert feed.run() == want
    assert feed.run() == want

"""Operational views: run ledger, quality history, alerts and activity windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.timewindow import day_end, day_start, instant, utc_day, within
from wardline.operators import alerts as A
from wardline.operators import quality as Q
from wardline.operators import runs as R
from wardline.operators.paging import page
from wardline.plans.triage import register_rows
from wardline.sources.tables import read_table

DEFAULT_NOW = "2026-01-01T00:00:00Z"
DEFAULT_SINCE = "2025-12-31T00:00:00Z"
DEFAULT_BETWEEN = ("2025-06-01T00:00:00Z", "2025-06-30T23:59:59.999999Z")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return R.fold_run_events(read_table(spark, root, "run_events"))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quality_snapshots")


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger(spark, root)


def daily_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_run_summary(ledger(spark, root))


def day_window(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day with events: its inclusive bounds and the events inside them."""
    events = read_table(spark, root, "run_events")
    days = events.groupBy(utc_day(F.col("event_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"))
    return days.select("day", day_start(F.col("day")).alias("window_start"),
                       day_end(F.col("day")).alias("window_end"), "events")


def operational_runs(spark: SparkSession, root: str) -> DataFrame:
    return R.operational_runs(ledger(spark, root))


def page_runs(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    runs = ledger(spark, root)
    latest = runs.orderBy(F.desc("started_at"), F.asc("id")).limit(1).select("status").scalar()
    return page(runs.select("id", "trigger_type", "started_at", "status"),
                [F.desc("started_at"), F.asc("id")], limit, offset).withColumn(
        "latest_status", latest)


def quality_history(spark: SparkSession, root: str, dimension: str = "patients",
                    limit: int = 50, offset: int = 0) -> DataFrame:
    rows = snapshots(spark, root).filter(F.col("dimension") == dimension).select(
        "snapshot_id", "pipeline_run_id", "total", "valid", "rejected", "rejection_rate",
        "recorded_at")
    return page(rows, [F.desc("recorded_at"), F.desc("snapshot_id")], limit, offset,
                total_name="total_count")


def latest_quality_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_snapshot_of_last_run(snapshots(spark, root))


def latest_quality_per_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Q.latest_per_day_and_dimension(snapshots(spark, root))


def relevant_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return Q.relevant_trend(snapshots(spark, root))


def alert_run_failed(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return A.run_failed(ledger(spark, root), start, end)


def alert_data_quality_low(spark: SparkSession, root: str,
                           threshold: float = A.DEFAULT_THRESHOLD) -> DataFrame:
    return A.data_quality_low(snapshots(spark, root), threshold)


def alert_triage_severe(spark: SparkSession, root: str) -> DataFrame:
    return A.triage_severe(register_rows(spark, root))


def all_alerts(spark: SparkSession, root: str, threshold: float = A.DEFAULT_THRESHOLD,
               start=None, end=None) -> DataFrame:
    return A.union_alerts(ledger(spark, root), snapshots(spark, root), register_rows(spark, root),
                          threshold, start, end)


def alerts_feed(spark: SparkSession, root: str, threshold: float = A.DEFAULT_THRESHOLD,
                start=None, end=None, severity: str | None = None) -> DataFrame:
    return A.feed(all_alerts(spark, root, threshold, start, end), severity)


def alert_incidents(spark: SparkSession, root: str, threshold: float = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Lasting faults, once each: when they began, their last alert, and the good run or snapshot that ended them."""
    return A.incidents(ledger(spark, root), snapshots(spark, root), threshold)


def _activity(kinds: dict[str, DataFrame], start=None, end=None, newest_first=True) -> DataFrame:
    out = None
    for kind, rows in kinds.items():
        part = rows.select(F.lit(kind).alias("kind"), F.col("id").cast("string").alias("id"),
                           F.col("ts")).filter(within(F.col("ts"), start, end))
        out = part if out is None else out.unionByName(part)
    order = F.desc("ts") if newest_first else F.asc("ts")
    return out.orderBy(F.asc("kind"), order, F.asc("id"))


def _kinds(spark, root):
    runs = ledger(spark, root)
    registered = register_rows(spark, root).filter(F.col("status") == "registered")
    c = F.col
    return {
        "run": runs.select("id", c("started_at").alias("ts")),
        "failed_run": runs.filter(c("status") == "failed").select("id", c("started_at").alias("ts")),
        "snapshot": snapshots(spark, root).select(c("snapshot_id").alias("id"),
                                                  c("recorded_at").alias("ts")),
        "triage": registered.select(c("external_id").alias("id"), c("triaged_at").alias("ts")),
        "severe_triage": registered.filter(c("level") == "grave").select(
            c("external_id").alias("id"), c("triaged_at").alias("ts")),
    }


def activity_since(spark: SparkSession, root: str, since=DEFAULT_SINCE) -> DataFrame:
    """Failed runs, snapshots and severe triage at or after ``since``, newest first."""
    kinds = _kinds(spark, root)
    wanted = {k: kinds[k] for k in ("failed_run", "snapshot", "severe_triage")}
    return _activity(wanted, start=since)


def activity_between(spark: SparkSession, root: str, start=DEFAULT_BETWEEN[0],
                     end=DEFAULT_BETWEEN[1]) -> DataFrame:
    """Runs, failed runs, snapshots, triage and severe triage in [start, end], oldest first."""
    return _activity(_kinds(spark, root), start=start, end=end, newest_first=False)


def operations_overview(spark: SparkSession, root: str, now=DEFAULT_NOW,
                        threshold: float = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts per severity and runs started in [now - 24 h, now], zero-filled."""
    end = instant(now)
    start = end - dt.timedelta(hours=24)
    alerts = all_alerts(spark, root, threshold, start, end)
    runs = ledger(spark, root).filter(within(F.col("started_at"), start, end))
    tagged = (alerts.select(F.col("severity").alias("metric"))
              .unionByName(runs.select(F.lit("runs_24h").alias("metric"))))
    metrics = (*A.SEVERITIES, "runs_24h")
    counts = tagged.agg(*[F.count_if(F.col("metric") == m).alias(m) for m in metrics])
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value"))
                     for m in metrics])
    return counts.select(F.inline(rows))


# ---------------------------------------------------------------- DuckDB SQL
def _latest_nonnull(col):
    return (f"(list({col} ORDER BY event_at DESC, {col} DESC) "
            f"FILTER (WHERE event = 'finish' AND {col} IS NOT NULL))[1]")


LEDGER_CTE = f"""starts AS (
  SELECT run_id, event_at AS started_at, trigger_type FROM run_events WHERE event = 'start'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_at, trigger_type NULLS FIRST) = 1),
fin AS (
  SELECT run_id, event_at AS finished_at, status, error_message FROM run_events WHERE event = 'finish'
  QUALIFY row_number() OVER (PARTITION BY run_id
    ORDER BY event_at DESC, status DESC NULLS LAST, error_message DESC NULLS LAST) = 1),
cnt AS (
  SELECT run_id, {_latest_nonnull('records_processed')} AS rp,
         {_latest_nonnull('records_rejected')} AS rr, {_latest_nonnull('images_processed')} AS ip
  FROM run_events GROUP BY run_id),
ledger AS (
  SELECT s.run_id AS id, s.trigger_type, s.started_at, f.finished_at,
         coalesce(f.status, 'running') AS status,
         CAST(coalesce(c.rp, 0) AS INTEGER) AS records_processed,
         CAST(coalesce(c.rr, 0) AS INTEGER) AS records_rejected,
         CAST(coalesce(c.ip, 0) AS INTEGER) AS images_processed, f.error_message
  FROM starts s LEFT JOIN fin f USING (run_id) LEFT JOIN cnt c USING (run_id))"""

RUN_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

DAILY_RUN_SUMMARY_SQL = f"""WITH {LEDGER_CTE}
SELECT CAST(started_at AS DATE) AS day, count(*) AS runs_in_day,
       count(*) FILTER (WHERE status = 'failed') AS failed_in_day,
       (list(id ORDER BY started_at DESC, id DESC))[1] AS last_run_id,
       (list(status ORDER BY started_at DESC, id DESC))[1] AS last_run_status
FROM ledger GROUP BY CAST(started_at AS DATE)"""

DAY_WINDOW_SQL = """
SELECT CAST(event_at AS DATE) AS day, CAST(CAST(event_at AS DATE) AS TIMESTAMP) AS window_start,
       CAST(CAST(event_at AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS window_end,
       count(*) AS events
FROM run_events GROUP BY CAST(event_at AS DATE)"""

OPERATIONAL_RUNS_SQL = f"""WITH {LEDGER_CTE}
SELECT id, trigger_type, started_at, status, status = 'failed' AS failed,
       (SELECT count(*) FROM ledger WHERE trigger_type = 'e2e-test') AS hidden
FROM ledger WHERE trigger_type IS DISTINCT FROM 'e2e-test' ORDER BY started_at DESC"""

PAGE_RUNS_SQL = f"""WITH {LEDGER_CTE}
SELECT id, trigger_type, started_at, status, (SELECT count(*) FROM ledger) AS total,
       (SELECT status FROM ledger ORDER BY started_at DESC, id LIMIT 1) AS latest_status
FROM ledger ORDER BY started_at DESC, id LIMIT 50"""

QUALITY_HISTORY_SQL = """
SELECT snapshot_id, pipeline_run_id, total, valid, rejected, rejection_rate, recorded_at,
       (SELECT count(*) FROM quality_snapshots WHERE dimension = 'patients') AS total_count
FROM quality_snapshots WHERE dimension = 'patients'
ORDER BY recorded_at DESC, snapshot_id DESC LIMIT 50"""

LATEST_QUALITY_SNAPSHOT_SQL = """
SELECT pipeline_run_id, dimension, total, valid, rejected, rejection_rate, recorded_at
FROM quality_snapshots
WHERE pipeline_run_id = (SELECT pipeline_run_id FROM quality_snapshots
                         ORDER BY recorded_at DESC, pipeline_run_id DESC LIMIT 1)
ORDER BY dimension"""

LATEST_QUALITY_PER_DIMENSION_SQL = """
SELECT CAST(recorded_at AS DATE) AS day, dimension, total, valid, rejected, rejection_rate, recorded_at
FROM quality_snapshots
QUALIFY row_number() OVER (PARTITION BY CAST(recorded_at AS DATE), dimension
                           ORDER BY recorded_at DESC, snapshot_id DESC) = 1"""

RELEVANT_QUALITY_TREND_SQL = """
SELECT snapshot_id, dimension, recorded_at, total, rejection_rate,
       row_number() OVER (PARTITION BY dimension ORDER BY recorded_at DESC, snapshot_id DESC) = 1
         AS is_latest
FROM quality_snapshots WHERE total > 100 ORDER BY dimension, recorded_at"""

ALERT_RUN_FAILED_SQL = f"""WITH {LEDGER_CTE}
SELECT 'pipeline_failed' AS alert_type, 'high' AS severity, 'pipeline_runs' AS source,
       id AS source_id, started_at AS created_at, trigger_type,
       coalesce(nullif(error_message, ''), 'no error message') AS detail
FROM ledger WHERE status = 'failed'"""

ALERT_DATA_QUALITY_LOW_SQL = """
SELECT snapshot_id, 'data_quality_low' AS alert_type, 'medium' AS severity,
       'data_quality_summary' AS source, pipeline_run_id || ':' || dimension AS source_id,
       recorded_at AS created_at, dimension, rejection_rate, rejected, total, 0.10::DOUBLE AS threshold
FROM quality_snapshots WHERE rejection_rate > 0.10::DOUBLE"""


def _triage_sql():
    from wardline.plans.triage import _IDS

    return _IDS


REGISTERED_CTE = f"""{_triage_sql()},
registered AS (
  SELECT 'TRIAGE-' || strftime(d, '%Y%m%d') || '-' || lpad(CAST(n AS VARCHAR), 4, '0') AS external_id,
         name, level, reasons, received_at AS triaged_at
  FROM numbered WHERE n <= 9999)"""

ALERT_TRIAGE_SEVERE_SQL = f"""WITH {REGISTERED_CTE}
SELECT 'triage_severe' AS alert_type, 'critical' AS severity, 'patients.triage' AS source,
       external_id AS source_id, triaged_at AS created_at, reasons, name
FROM registered WHERE level = 'grave'"""

_ALL_ALERTS = f"""{LEDGER_CTE}, {REGISTERED_CTE.replace('WITH ', '')},
alerts AS (
  SELECT 'pipeline_failed' AS alert_type, 'high' AS severity, 'pipeline_runs' AS source,
         id AS source_id, started_at AS created_at FROM ledger WHERE status = 'failed'
  UNION ALL
  SELECT 'data_quality_low', 'medium', 'data_quality_summary', pipeline_run_id || ':' || dimension,
         recorded_at FROM quality_snapshots WHERE rejection_rate > 0.10::DOUBLE
  UNION ALL
  SELECT 'triage_severe', 'critical', 'patients.triage', external_id, triaged_at
  FROM registered WHERE level = 'grave')"""

ALERTS_FEED_SQL = f"""WITH {_ALL_ALERTS}
SELECT * FROM alerts
ORDER BY CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END,
         created_at DESC, source_id"""

_KINDS = f"""{_ALL_ALERTS},
kinds AS (
  SELECT 'run' AS kind, id, started_at AS ts FROM ledger
  UNION ALL SELECT 'failed_run', id, started_at FROM ledger WHERE status = 'failed'
  UNION ALL SELECT 'snapshot', CAST(snapshot_id AS VARCHAR), recorded_at FROM quality_snapshots
  UNION ALL SELECT 'triage', external_id, triaged_at FROM registered
  UNION ALL SELECT 'severe_triage', external_id, triaged_at FROM registered WHERE level = 'grave')"""

ACTIVITY_SINCE_SQL = f"""WITH {_KINDS}
SELECT * FROM kinds WHERE kind IN ('failed_run', 'snapshot', 'severe_triage')
  AND ts >= TIMESTAMPTZ '2025-12-31 00:00:00+00' ORDER BY kind, ts DESC"""

ACTIVITY_BETWEEN_SQL = f"""WITH {_KINDS}
SELECT * FROM kinds
WHERE ts BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'
ORDER BY kind, ts"""

OPERATIONS_OVERVIEW_SQL = f"""WITH {_ALL_ALERTS},
w AS (SELECT TIMESTAMPTZ '2025-12-31 00:00:00+00' AS lo, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS hi)
SELECT s.metric, count(a.severity) AS value
FROM (VALUES ('critical'), ('high'), ('medium'), ('low')) AS s(metric)
LEFT JOIN alerts a ON a.severity = s.metric
  AND a.created_at BETWEEN (SELECT lo FROM w) AND (SELECT hi FROM w)
GROUP BY s.metric
UNION ALL
SELECT 'runs_24h', count(*) FROM ledger
WHERE started_at BETWEEN (SELECT lo FROM w) AND (SELECT hi FROM w)"""

ALERT_INCIDENTS_SQL = f"""WITH {LEDGER_CTE},
seq AS (
  SELECT 'pipeline_runs' AS source, 'high' AS severity, NULL AS dimension, finished_at AS moment, NULL AS number, id,
         status = 'failed' AS alert FROM ledger WHERE finished_at IS NOT NULL
  UNION ALL
  SELECT 'data_quality_summary', 'medium', dimension, recorded_at, snapshot_id, CAST(snapshot_id AS VARCHAR),
         rejection_rate > 0.10 FROM quality_snapshots),
marked AS (
  SELECT *, count(*) FILTER (WHERE NOT alert) OVER w AS good_before, lead(moment) OVER w AS next_at, row_number() OVER w AS place
  FROM seq WINDOW w AS (PARTITION BY source, dimension ORDER BY moment, number, id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT source, severity, dimension, (list(id ORDER BY place))[1] AS first_id, min(moment) AS opened_at,
       max(moment) AS last_alert_at, (list(next_at ORDER BY place DESC))[1] AS closed_at, count(*) AS alerts
FROM marked WHERE alert GROUP BY source, severity, dimension, good_before"""

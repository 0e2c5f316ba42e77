"""Daily operations report: one row per UTC day, and its byte-stable text export.

Days come from a date spine built from the range parameters, exploded from
the one-row aggregate of current store totals (so every day carries the same
totals without a join); every daily aggregate is left-joined onto the spine,
so a day without activity reports zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.timewindow import utc_day
from wardline.operators import alerts as A
from wardline.operators import quality as Q
from wardline.operators import runs as R
from wardline.plans.operations import ledger, snapshots
from wardline.plans.store import total_counts as store_totals
from wardline.plans.triage import register_rows
from wardline.session import fresh_dir

DEFAULT_FIRST = dt.date(2025, 1, 1)
DEFAULT_LAST = dt.date(2025, 12, 31)
SEVERITY_ORDER = {name: i for i, name in enumerate(A.SEVERITIES)}


def _report_parts(spark, root, first, last, threshold):
    c = F.col
    in_range = (c("day") >= F.lit(first)) & (c("day") <= F.lit(last))
    runs_ledger = ledger(spark, root)
    quality_rows = snapshots(spark, root)
    register = register_rows(spark, root)
    runs = R.daily_run_summary(runs_ledger).filter(in_range)
    quality = (Q.latest_per_day_and_dimension(quality_rows).filter(in_range)
               .groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct(
                   "dimension", F.struct("total", "valid", "rejected", "rejection_rate")))).alias("quality")))
    registered = register.filter(c("status") == "registered")
    triage = (registered.withColumn("day", utc_day(c("triaged_at"))).filter(in_range)
              .groupBy("day").agg(*[F.count_if(c("level") == lvl).alias(lvl)
                                    for lvl in ("grave", "medio", "leve")]))
    alerts = (A.union_alerts(runs_ledger, quality_rows, register, threshold)
              .withColumn("day", utc_day(c("created_at"))).filter(in_range))
    return runs, quality, triage, alerts


def daily_report(spark: SparkSession, root: str, first: dt.date = DEFAULT_FIRST,
                 last: dt.date = DEFAULT_LAST, threshold: float = A.DEFAULT_THRESHOLD) -> DataFrame:
    c = F.col
    runs, quality, triage, alerts = _report_parts(spark, root, first, last, threshold)
    per_day_alerts = alerts.groupBy("day").agg(F.count(F.lit(1)).alias("alerts"))
    totals = store_totals(spark, root)
    zero = F.lit(0).cast("bigint")
    empty_quality = F.create_map().cast(
        "map<string,struct<total:int,valid:int,rejected:int,rejection_rate:double>>")
    # The store totals are one global aggregate row; exploding the day range
    # from it gives every day the same totals without a join.
    spine = totals.select("*", F.explode(F.sequence(F.lit(first), F.lit(last),
                                                    F.expr("INTERVAL 1 DAY"))).alias("day"))
    report = (spine
              .join(runs, "day", "left").join(quality, "day", "left")
              .join(triage, "day", "left").join(per_day_alerts, "day", "left"))
    return report.select(
        "day", F.coalesce(c("runs_in_day"), zero).alias("runs_in_day"),
        F.coalesce(c("failed_in_day"), zero).alias("failed_in_day"), "last_run_id",
        F.coalesce(c("quality"), empty_quality).alias("quality"),
        *[F.coalesce(c(lvl), zero).alias(lvl) for lvl in ("grave", "medio", "leve")],
        (F.coalesce(c("grave"), zero) + F.coalesce(c("medio"), zero) + F.coalesce(c("leve"), zero))
        .alias("triage_total"),
        F.coalesce(c("alerts"), zero).alias("alerts"),
        *[c(name).cast("bigint").alias(name) for name in ("patients", "admissions", "radiographs")],
        F.lit(float(threshold)).alias("threshold")).orderBy("day")


def render(report: DataFrame, alerts: DataFrame) -> DataFrame:
    """day and text: the report as Markdown with no generation time, so equal state gives equal bytes.

    Quality dimensions are sorted by name; alerts by severity, then time
    ascending, then source id.
    """
    c = F.col
    session_zone = report.sparkSession.conf.get("spark.sql.session.timeZone")
    rank = A.severity_rank(c("severity"))
    lines = alerts.groupBy("day").agg(F.array_sort(F.collect_list(F.struct(
        rank.alias("rank"), c("created_at"), c("source_id"), c("severity"), c("alert_type")))).alias("_a"))
    joined = report.join(lines, "day", "left")
    quality_lines = F.array_join(F.transform(
        F.array_sort(F.map_keys(c("quality"))),
        lambda k: F.format_string("| %s | %d | %d | %d | %.4f |", k, c("quality")[k]["total"],
                                  c("quality")[k]["valid"], c("quality")[k]["rejected"],
                                  c("quality")[k]["rejection_rate"])), "\n")
    alert_lines = F.array_join(F.transform(
        F.coalesce(c("_a"), F.array()),
        lambda a: F.format_string("- [%s] %s %s at %s", a["severity"], a["alert_type"],
                                  a["source_id"],
                                  F.date_format(F.to_utc_timestamp(a["created_at"], session_zone),
                                                "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))),
        "\n")
    text = F.concat_ws(
        "\n",
        F.format_string("# Daily report %s", F.date_format(c("day"), "yyyy-MM-dd")), F.lit(""),
        F.lit("## Pipeline"),
        F.format_string("- runs: %d", c("runs_in_day")),
        F.format_string("- failed: %d", c("failed_in_day")),
        F.concat(F.lit("- last run: "), F.coalesce(c("last_run_id"), F.lit("none"))), F.lit(""),
        F.lit("## Data quality"), F.lit("| dimension | total | valid | rejected | rate |"),
        F.lit("|---|---|---|---|---|"), quality_lines, F.lit(""),
        F.lit("## Triage"),
        F.format_string("- grave: %d, medio: %d, leve: %d, total: %d", c("grave"), c("medio"),
                        c("leve"), c("triage_total")), F.lit(""),
        F.format_string("## Alerts (%d, threshold %.2f)", c("alerts"), c("threshold")), alert_lines,
        F.lit(""), F.lit("## Store"),
        F.format_string("- patients: %d, admissions: %d, radiographs: %d", c("patients"),
                        c("admissions"), c("radiographs")), F.lit(""))
    return joined.select("day", text.alias("text"))


def report_export(spark: SparkSession, root: str, first: dt.date = DEFAULT_FIRST,
                  last: dt.date = DEFAULT_LAST, threshold: float = A.DEFAULT_THRESHOLD,
                  out: str | None = None) -> DataFrame:
    """Render every day's report and write one text file per day (partitioned by day)."""
    report = daily_report(spark, root, first, last, threshold)
    *_, alerts = _report_parts(spark, root, first, last, threshold)
    rendered = render(report, alerts)
    out = out or fresh_dir(spark, "reports")
    written = rendered.select(F.date_format("day", "yyyy-MM-dd").alias("day"), "text")
    # one task per day, so each day's report is one file
    written.repartition("day").write.mode("overwrite").partitionBy("day").text(out)
    return spark.read.text(out, wholetext=True).select(F.col("day").cast("date").alias("day"),
                                       F.col("value").alias("text"))


# ---------------------------------------------------------------- DuckDB SQL
def _daily_report_sql():
    from wardline.plans.operations import _ALL_ALERTS
    from wardline.plans.store import IMAGE_INGEST_CTE, _batched_cte

    return f"""WITH {_ALL_ALERTS}, {_batched_cte()}, {IMAGE_INGEST_CTE},
att AS (SELECT * FROM firsts WHERE patient_external_id IN (SELECT external_id FROM store_p)),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
dr AS (SELECT CAST(started_at AS DATE) AS day, count(*) AS runs_in_day,
              count(*) FILTER (WHERE status = 'failed') AS failed_in_day,
              (list(id ORDER BY started_at DESC, id DESC))[1] AS last_run_id
       FROM ledger GROUP BY 1),
lq AS (SELECT CAST(recorded_at AS DATE) AS day, dimension, total, valid, rejected, rejection_rate
       FROM quality_snapshots
       QUALIFY row_number() OVER (PARTITION BY CAST(recorded_at AS DATE), dimension
                                  ORDER BY recorded_at DESC, snapshot_id DESC) = 1),
qm AS (SELECT day, map_from_entries(list((dimension, {{'total': total, 'valid': valid,
         'rejected': rejected, 'rejection_rate': rejection_rate}}))) AS quality FROM lq GROUP BY day),
tr AS (SELECT CAST(triaged_at AS DATE) AS day, count(*) FILTER (WHERE level = 'grave') AS grave,
              count(*) FILTER (WHERE level = 'medio') AS medio,
              count(*) FILTER (WHERE level = 'leve') AS leve FROM registered GROUP BY 1),
al AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM alerts GROUP BY 1)
SELECT d.day, coalesce(dr.runs_in_day, 0) AS runs_in_day, coalesce(dr.failed_in_day, 0) AS failed_in_day,
       dr.last_run_id, coalesce(qm.quality, MAP {{}}) AS quality,
       coalesce(tr.grave, 0) AS grave, coalesce(tr.medio, 0) AS medio, coalesce(tr.leve, 0) AS leve,
       coalesce(tr.grave, 0) + coalesce(tr.medio, 0) + coalesce(tr.leve, 0) AS triage_total,
       coalesce(al.n, 0) AS alerts, (SELECT count(*) FROM store_p) AS patients,
       (SELECT count(*) FROM store_a) AS admissions, (SELECT count(*) FROM att) AS radiographs,
       0.10::DOUBLE AS threshold
FROM days d LEFT JOIN dr USING (day) LEFT JOIN qm USING (day) LEFT JOIN tr USING (day)
  LEFT JOIN al USING (day) ORDER BY d.day"""


DAILY_REPORT_SQL = _daily_report_sql()

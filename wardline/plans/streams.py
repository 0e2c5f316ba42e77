"""Streaming jobs run to completion over the current tables (available-now trigger)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.etl import Store
from wardline.plans.triage import DEFAULT_AS_OF
from wardline.session import fresh_dir
from wardline.sources.streams import stream_table
from wardline.streaming import alerts as alert_stream
from wardline.streaming import inbox


def run_inbox(spark: SparkSession, root: str, store: Store, checkpoint: str) -> None:
    query = inbox.start(stream_table(spark, root, "raw_patients"),
                        stream_table(spark, root, "raw_admissions"), store, checkpoint)
    query.awaitTermination()


def paired_batch_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each ready inbox folder run once, in readiness order; status and counters per folder."""
    work = fresh_dir(spark, "inbox")
    store = Store(spark, f"{work}/store")
    run_inbox(spark, root, store, f"{work}/checkpoint")
    return inbox.batch_results(store)


def run_alert_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                     as_of: dt.date = DEFAULT_AS_OF) -> None:
    queries = alert_stream.start(stream_table(spark, root, "run_events"),
                                 stream_table(spark, root, "quality_snapshots"),
                                 stream_table(spark, root, "triage_requests"), out, checkpoint, as_of)
    for query in queries:
        query.awaitTermination()


def alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """All alerts emitted by the alert stream once every source row is consumed."""
    work = fresh_dir(spark, "alerts")
    run_alert_stream(spark, root, f"{work}/out", f"{work}/checkpoint")
    return alert_stream.emitted(spark, f"{work}/out")


# ---------------------------------------------------------------- DuckDB SQL
def _alerts_sql():
    from wardline.plans.operations import ALERTS_FEED_SQL

    return ALERTS_FEED_SQL


ALERTS_STREAM_SQL = _alerts_sql()


def _paired_sql():
    from wardline.plans.records import ADMISSION_REASON_SQL, PATIENT_REASON_SQL
    from wardline.plans.store import _batched_cte

    folder = "regexp_extract(source_file, '^(.*)/[^/]*$', 1)"
    return f"""WITH {_batched_cte()},
p_rej AS (SELECT {folder} AS batch_folder, count(*) AS n FROM raw_patients
          WHERE ({PATIENT_REASON_SQL}) IS NOT NULL GROUP BY 1),
a_rej AS (SELECT {folder} AS batch_folder, count(*) AS n FROM raw_admissions
          WHERE ({ADMISSION_REASON_SQL}) IS NOT NULL GROUP BY 1),
orph AS (SELECT batch_folder, count(*) AS n FROM dedup_a d
         WHERE NOT EXISTS (SELECT 1 FROM kept_p k WHERE k.batch_folder = d.batch_folder
                           AND k.external_id = d.patient_external_id) GROUP BY 1),
kp AS (SELECT batch_folder, count(*) AS n FROM kept_p GROUP BY 1),
ka AS (SELECT batch_folder, count(*) AS n FROM kept_a GROUP BY 1)
SELECT b.batch_folder, b.ready_at, 'success' AS status,
       CAST(coalesce(kp.n, 0) + coalesce(ka.n, 0) AS INTEGER) AS records_processed,
       CAST(coalesce(p_rej.n, 0) + coalesce(a_rej.n, 0) + coalesce(orph.n, 0) AS INTEGER)
         AS records_rejected,
       0 AS images_processed
FROM batches b LEFT JOIN kp USING (batch_folder) LEFT JOIN ka USING (batch_folder)
  LEFT JOIN p_rej USING (batch_folder) LEFT JOIN a_rej USING (batch_folder)
  LEFT JOIN orph USING (batch_folder)"""


PAIRED_BATCH_STREAM_SQL = _paired_sql()

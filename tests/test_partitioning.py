"""Results do not depend on how the input is partitioned."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import spark_rows
from wardline.operators import records as ops
from wardline.operators import triage as T
from wardline.operators.store import BatchedRecords
from wardline.plans import records, triage


def same(a, b):
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def layouts(df):
    return [df.coalesce(1), df.repartition(7), df.repartition(3, F.col(df.columns[0]))]


def test_record_run_is_layout_free(spark, odd):
    p, a = records.raw_patients(spark, odd), records.raw_admissions(spark, odd)
    base = ops.RecordRun(p, a)
    for lp, la in zip(layouts(p), layouts(a)):
        run = ops.RecordRun(lp, la)
        assert same(run.rejected_records(), base.rejected_records())
        assert same(ops.quality_rows(run.counters()), ops.quality_rows(base.counters()))
        assert same(run.kept_admissions.select("patient_external_id", "admission_date", "department"),
                    base.kept_admissions.select("patient_external_id", "admission_date", "department"))


def test_batched_store_is_layout_free(spark, odd):
    p, a = records.raw_patients(spark, odd), records.raw_admissions(spark, odd)
    base = BatchedRecords(p, a).upserted_patients().select("external_id", "created_at", "batches")
    for lp, la in zip(layouts(p), layouts(a)):
        got = BatchedRecords(lp, la).upserted_patients().select("external_id", "created_at", "batches")
        assert same(got, base)


def test_triage_ids_are_layout_free(spark, odd):
    req = triage.requests(spark, odd)
    as_of = dt.date(2026, 1, 1)

    def ids(df):
        valid = T.validate_intake(T.distinct_requests(df), as_of).filter(F.col("valid"))
        return T.assign_ids(valid).select("request_id", "triage_id", "refused")

    base = ids(req)
    for layout in layouts(req):
        assert same(ids(layout), base)

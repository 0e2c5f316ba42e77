"""Validation, dedup, orphan and counter rules on small rows built here.

All patient and admission rows below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.functions import records as R
from wardline.operators import records as ops
from wardline.sources.intake import MissingColumnsError, require_columns

P_COLS = "external_id string, name string, birth_date string, gender string, blood_type string, source_file string"
A_COLS = ("patient_external_id string, admission_date string, discharge_date string, department string, "
          "diagnosis_code string, diagnosis_description string, status string, source_file string")


def reasons(spark, rows):
    df = spark.createDataFrame(rows, P_COLS)
    return [r.rejection_reason for r in ops.validate_patients(df).collect()]


def test_first_failure_wins_and_nulls_fail(spark):
    rows = [("bad", " ", "01/01/1970", "x", "0+", "f"),
            ("HOSP-000001", "  ", "1990-01-01", "M", "A+", "f"),
            ("HOSP-000002", "Ana", "1990-01-01", None, "A+", "f"),
            ("HOSP-000003", "\t", "1990-01-01", "F", "B-", "f"),
            ("HOSP-000004\n", "Eva", "2025-02-30\n", "Other", "AB+", "f"),
            ("HOSP-00005", "Eva", "1990-01-01", "F", "O-", "f"),
            ("HOSP-000006", "Eva", "1990-1-01", "F", "O-", "f"),
            ("HOSP-000007", "Eva", "1990-01-01", "f", "O-", "f"),
            (None, None, None, None, None, "f")]
    assert reasons(spark, rows) == [
        "invalid external_id", "missing name", "invalid gender", None, None,
        "invalid external_id", "invalid birth_date", "invalid gender", "invalid external_id"]


def test_admission_rules(spark):
    rows = [("HOSP-000001", "2024-02-30", None, " Cardiology ", None, None, "admitted", "f"),
            ("HOSP-000001", "2024-01-01", None, "   ", None, None, "admitted", "f"),
            ("HOSP-000001", "2024-01-01", None, "ICU", None, None, "ADMITTED", "f"),
            ("HOSP-000001", "24-01-01", None, "ICU", None, None, "admitted", "f")]
    got = [r.rejection_reason for r in
           ops.validate_admissions(spark.createDataFrame(rows, A_COLS)).collect()]
    assert got == [None, "missing department", "invalid status", "invalid admission_date"]


@pytest.mark.parametrize("birth,as_of,age", [
    ("1980-05-12", dt.date(2026, 4, 21), 45), ("1980-05-12", dt.date(2026, 6, 1), 46),
    ("2000-02-29", dt.date(2023, 2, 28), 23), ("2030-01-01", dt.date(2026, 1, 1), -4),
    ("2025-02-30", dt.date(2026, 1, 1), None), (None, dt.date(2026, 1, 1), None)])
def test_patient_age(spark, birth, as_of, age):
    df = spark.createDataFrame([(birth,)], "birth_date string")
    assert df.select(R.patient_age(F.col("birth_date"), F.lit(as_of))).first()[0] == age


def test_diagnosis_category(spark):
    codes = ["U07.2", "J12.1", "I21.9", None, "u07.1", " J18.9", "J1", "", "J18"]
    df = spark.createDataFrame([(c,) for c in codes], "diagnosis_code string")
    got = [r[0] for r in df.select(R.diagnosis_category(F.col("diagnosis_code"))).collect()]
    assert got == ["COVID-19", "Pneumonia", "Other", "Unknown", "Other", "Other", "Other", "Other",
                   "Pneumonia"]


def test_orphans_and_run_stats(spark):
    patients = spark.createDataFrame([("HOSP-000001", "Ana", "1990-01-01", "F", "A+", "p")], P_COLS)
    admissions = spark.createDataFrame([
        ("HOSP-000001", "2024-01-01", None, "ICU", "U07.1", None, "admitted", "a"),
        ("HOSP-000002", "2024-01-01", None, "ICU", None, None, "admitted", "a"),
        ("HOSP-000003", "2024-01-02", None, "ICU", None, None, "admitted", "a")], A_COLS)
    run = ops.RecordRun(patients, admissions)
    stats = ops.run_stats_row(run.counters()).first()
    assert (stats.records_processed, stats.records_rejected, stats.images_processed) == (2, 2, 0)
    orphans = run.rejected_records().filter(F.col("rejection_reason") == ops.ORPHAN_REASON).collect()
    assert len(orphans) == 2 and all(o.raw_data["diagnosis_category"] == "Unknown" for o in orphans)


def test_dedup_keeps_one_valid_row_and_trims(spark):
    patients = spark.createDataFrame([
        ("HOSP-000001", " Ana ", "1990-01-01", "F", "A+", "p"),
        ("HOSP-000001", "Ana", "1990-01-01", "F", "A+", "p"),
        ("HOSP-000001", "Bea", "1991-01-01", "F", "B+", "p")], P_COLS)
    kept = ops.dedup_patients(ops.valid_rows(ops.validate_patients(patients))).collect()
    assert len(kept) == 1 and kept[0].name in {"Ana", "Bea"}
    admissions = spark.createDataFrame([
        ("HOSP-000001", "2024-01-01", None, " ICU", None, None, "admitted", "a"),
        ("HOSP-000001", "2024-01-01", None, "ICU", None, None, "discharged", "a"),
        ("HOSP-000001", "2024-01-01", None, "icu", None, None, "admitted", "a")], A_COLS)
    deduped = ops.dedup_admissions(ops.valid_rows(ops.validate_admissions(admissions)))
    assert sorted(r.department for r in deduped.collect()) == ["ICU", "icu"]


def test_quality_rate_example(spark):
    counters = spark.createDataFrame(
        [(0, 0, 0, 15, 100, 80, 5)],
        "patients_rejected long, patients_valid long, patients_kept long, admissions_rejected long, "
        "admissions_valid long, admissions_kept long, admissions_orphan long")
    rows = {r.dimension: r for r in ops.quality_rows(counters).collect()}
    assert (rows["admissions"].total, rows["admissions"].rejected) == (100, 20)
    assert rows["admissions"].rejection_rate == pytest.approx(0.20)
    assert rows["patients"].rejection_rate == 0.0


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([("HOSP-000001", "Ana")], "external_id string, name string")
    with pytest.raises(MissingColumnsError):
        require_columns(df, "patients")
    reordered = spark.createDataFrame([("A+", "F", "1990-01-01", "Ana", "HOSP-000001", "x")],
                                      "blood_type string, gender string, birth_date string, "
                                      "name string, external_id string, extra string")
    assert require_columns(reordered, "patients").columns == list(R.PATIENT_FIELDS)


def test_funnel_balances(spark, sf001, odd):
    from wardline.plans.records import ingest_funnel
    for root in (sf001, odd):
        rows = {(r.entity, r.outcome): r.rows for r in ingest_funnel(spark, root).collect()}
        for entity in ("patients", "admissions"):
            parts = sum(rows[(entity, o)] for o in ("rejected", "duplicate", "orphan", "kept"))
            assert rows[(entity, "raw")] == parts

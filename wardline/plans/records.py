"""Record ETL jobs over one run of raw patients and admissions.

Both raw tables together form one run. The SQL constants state the same
results for DuckDB over the raw tables registered as views; tests compare
the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import records as R
from wardline.operators import records as ops
from wardline.sources.intake import require_columns, scan_summary
from wardline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def raw_patients(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "raw_patients"), "patients",
                           ("source_file", "file_arrived_at"))


def raw_admissions(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "raw_admissions"), "admissions",
                           ("source_file", "file_arrived_at"))


def record_run(spark: SparkSession, root: str) -> ops.RecordRun:
    return ops.RecordRun(raw_patients(spark, root), raw_admissions(spark, root))


def csv_contract_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows and null ids per entity and source file, as the file scan yields them."""
    return scan_summary(read_table(spark, root, "raw_patients"),
                        read_table(spark, root, "raw_admissions"))


def first_failure_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows per entity, split (valid or rejected) and first failed rule, both tables at once."""
    def split(tagged, entity):
        return tagged.groupBy(
            F.lit(entity).alias("entity"),
            F.when(F.col(ops.REASON).isNull(), "valid").otherwise("rejected").alias("split"),
            ops.REASON).agg(F.count(F.lit(1)).alias("rows"))

    return (split(ops.validate_patients(raw_patients(spark, root)), "patients")
            .unionByName(split(ops.validate_admissions(raw_admissions(spark, root)), "admissions")))


def validate_patients(spark: SparkSession, root: str) -> DataFrame:
    tagged = ops.validate_patients(raw_patients(spark, root))
    return tagged.select(*R.PATIENT_FIELDS, "source_file", ops.REASON)


def validate_admissions(spark: SparkSession, root: str) -> DataFrame:
    tagged = ops.validate_admissions(raw_admissions(spark, root))
    return tagged.select(*R.ADMISSION_FIELDS, "source_file", ops.REASON)


def dedup_patients(spark: SparkSession, root: str) -> DataFrame:
    return record_run(spark, root).patients


def dedup_admissions(spark: SparkSession, root: str) -> DataFrame:
    run = record_run(spark, root)
    return ops.dedup_admissions(ops.valid_rows(run.admissions_tagged)).select(
        "patient_external_id", "admission_date", "department", "discharge_date",
        "diagnosis_code", "diagnosis_description", "status")


def orphan_split(spark: SparkSession, root: str) -> DataFrame:
    flagged = record_run(spark, root).admissions_flagged
    return flagged.select(
        "patient_external_id", "admission_date", "department", "is_orphan",
        F.when(F.col("is_orphan"), F.lit(ops.ORPHAN_REASON)).alias(ops.REASON))


def patient_age(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    valid = ops.valid_rows(ops.validate_patients(raw_patients(spark, root)))
    pairs = valid.select("external_id", "birth_date").distinct()
    return pairs.withColumn("age", R.patient_age(F.col("birth_date"), F.lit(as_of)))


def diagnosis_category(spark: SparkSession, root: str) -> DataFrame:
    codes = raw_admissions(spark, root).groupBy("diagnosis_code").agg(
        F.count(F.lit(1)).alias("rows"))
    return codes.select("diagnosis_code",
                        R.diagnosis_category(F.col("diagnosis_code")).alias("diagnosis_category"),
                        "rows")


def rejected_records(spark: SparkSession, root: str) -> DataFrame:
    return record_run(spark, root).rejected_records()


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.quality_rows(record_run(spark, root).counters())


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.run_stats_row(record_run(spark, root).counters())


def ingest_funnel(spark: SparkSession, root: str) -> DataFrame:
    return ops.funnel_rows(record_run(spark, root).counters())


def admissions_by_department(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_by(record_run(spark, root).kept_admissions, F.col("department"),
                        "department")


def admissions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_by(record_run(spark, root).kept_admissions,
                        R.admission_month(F.col("admission_date")), "month", descending=False)


def admissions_by_diagnosis_category(spark: SparkSession, root: str) -> DataFrame:
    return ops.count_by(record_run(spark, root).kept_admissions,
                        R.diagnosis_category(F.col("diagnosis_code")), "diagnosis_category")


# ---------------------------------------------------------------- DuckDB SQL
# Java's "$" also matches before one final line terminator; RE2 needs it spelled out.
_EOL = r"(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?"


def _id_ok(c):
    return f"coalesce(regexp_full_match({c}, 'HOSP-[0-9]{{6}}{_EOL}'), false)"


def _date_ok(c):
    return f"coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_EOL}'), false)"


def _filled(c):
    return f"coalesce(trim({c}, ' ') <> '', false)"


def _in(c, values):
    return f"coalesce({c} IN ({', '.join(repr(v) for v in values)}), false)"


PATIENT_REASON_SQL = f"""CASE
  WHEN NOT {_id_ok('external_id')} THEN 'invalid external_id'
  WHEN NOT {_filled('name')} THEN 'missing name'
  WHEN NOT {_date_ok('birth_date')} THEN 'invalid birth_date'
  WHEN NOT {_in('gender', R.GENDERS)} THEN 'invalid gender'
  WHEN NOT {_in('blood_type', R.BLOOD_TYPES)} THEN 'invalid blood_type'
END"""

ADMISSION_REASON_SQL = f"""CASE
  WHEN NOT {_id_ok('patient_external_id')} THEN 'invalid patient_external_id'
  WHEN NOT {_date_ok('admission_date')} THEN 'invalid admission_date'
  WHEN NOT {_filled('department')} THEN 'missing department'
  WHEN NOT {_in('status', R.ADMISSION_STATUSES)} THEN 'invalid status'
END"""

CATEGORY_SQL = """CASE WHEN diagnosis_code IS NULL THEN 'Unknown'
  WHEN starts_with(diagnosis_code, 'U07') THEN 'COVID-19'
  WHEN regexp_matches(diagnosis_code, '^J1[2-8]') THEN 'Pneumonia'
  ELSE 'Other' END"""

VALIDATE_PATIENTS_SQL = f"""
SELECT external_id, name, birth_date, gender, blood_type, source_file,
       {PATIENT_REASON_SQL} AS rejection_reason
FROM raw_patients"""

FIRST_FAILURE_SPLIT_SQL = f"""
SELECT 'patients' AS entity, CASE WHEN r IS NULL THEN 'valid' ELSE 'rejected' END AS split,
       r AS rejection_reason, count(*) AS rows
FROM (SELECT {PATIENT_REASON_SQL} AS r FROM raw_patients) GROUP BY ALL
UNION ALL
SELECT 'admissions', CASE WHEN r IS NULL THEN 'valid' ELSE 'rejected' END, r, count(*)
FROM (SELECT {ADMISSION_REASON_SQL} AS r FROM raw_admissions) GROUP BY ALL"""

VALIDATE_ADMISSIONS_SQL = f"""
SELECT patient_external_id, admission_date, discharge_date, department, diagnosis_code,
       diagnosis_description, status, source_file, {ADMISSION_REASON_SQL} AS rejection_reason
FROM raw_admissions"""

_KEPT_PATIENTS = f"""
valid_p AS (SELECT external_id, trim(name, ' ') AS name, birth_date, gender, blood_type
            FROM raw_patients WHERE ({PATIENT_REASON_SQL}) IS NULL),
kept_p AS (SELECT external_id, name, birth_date, gender, blood_type FROM (
    SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY name NULLS FIRST,
        birth_date NULLS FIRST, gender NULLS FIRST, blood_type NULLS FIRST) AS rn
    FROM valid_p) WHERE rn = 1)"""

_KEPT_ADMISSIONS = f"""
valid_a AS (SELECT patient_external_id, admission_date, trim(department, ' ') AS department,
                   discharge_date, diagnosis_code, diagnosis_description, status, source_file
            FROM raw_admissions WHERE ({ADMISSION_REASON_SQL}) IS NULL),
dedup_a AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_external_id, admission_date, department
        ORDER BY discharge_date NULLS FIRST, diagnosis_code NULLS FIRST,
                 diagnosis_description NULLS FIRST, status NULLS FIRST, source_file) AS rn
    FROM valid_a) WHERE rn = 1),
flag_a AS (SELECT d.*, k.external_id IS NULL AS is_orphan
           FROM dedup_a d LEFT JOIN kept_p k ON d.patient_external_id = k.external_id),
kept_a AS (SELECT * FROM flag_a WHERE NOT is_orphan)"""

DEDUP_PATIENTS_SQL = f"WITH {_KEPT_PATIENTS} SELECT * FROM kept_p"

DEDUP_ADMISSIONS_SQL = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS}
SELECT patient_external_id, admission_date, department, discharge_date, diagnosis_code,
       diagnosis_description, status FROM dedup_a"""

ORPHAN_SPLIT_SQL = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS}
SELECT patient_external_id, admission_date, department, is_orphan,
       CASE WHEN is_orphan THEN 'orphan patient_external_id' END AS rejection_reason
FROM flag_a"""

_AS_OF_DUCK = "DATE '2026-01-01'"
_BIRTH = "try_cast(rtrim(birth_date, chr(13) || chr(10)) AS DATE)"

PATIENT_AGE_SQL = f"""
SELECT external_id, birth_date,
  CAST(floor(((year({_AS_OF_DUCK}) - year(b)) * 12 + month({_AS_OF_DUCK}) - month(b)
    + CASE WHEN day({_AS_OF_DUCK}) = day(b)
             OR (day({_AS_OF_DUCK}) = day(last_day({_AS_OF_DUCK})) AND day(b) = day(last_day(b)))
           THEN 0 ELSE (day({_AS_OF_DUCK}) - day(b)) / 31.0 END) / 12) AS INTEGER) AS age
FROM (SELECT DISTINCT external_id, birth_date, {_BIRTH} AS b
      FROM raw_patients WHERE ({PATIENT_REASON_SQL}) IS NULL)"""

DIAGNOSIS_CATEGORY_SQL = f"""
SELECT diagnosis_code, {CATEGORY_SQL} AS diagnosis_category, count(*) AS rows
FROM raw_admissions GROUP BY diagnosis_code"""

REJECTED_RECORDS_SQL = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS}
SELECT 'patients' AS entity, source_file, {PATIENT_REASON_SQL} AS rejection_reason,
  MAP {{'external_id': external_id, 'name': name, 'birth_date': birth_date, 'gender': gender,
       'blood_type': blood_type}} AS raw_data
FROM raw_patients WHERE ({PATIENT_REASON_SQL}) IS NOT NULL
UNION ALL
SELECT 'admissions', source_file, {ADMISSION_REASON_SQL},
  MAP {{'patient_external_id': patient_external_id, 'admission_date': admission_date,
       'discharge_date': discharge_date, 'department': department,
       'diagnosis_code': diagnosis_code, 'diagnosis_description': diagnosis_description,
       'status': status}}
FROM raw_admissions WHERE ({ADMISSION_REASON_SQL}) IS NOT NULL
UNION ALL
SELECT 'admissions', source_file, 'orphan patient_external_id',
  MAP {{'patient_external_id': patient_external_id, 'admission_date': admission_date,
       'discharge_date': discharge_date, 'department': department,
       'diagnosis_code': diagnosis_code, 'diagnosis_description': diagnosis_description,
       'status': status, 'diagnosis_category': {CATEGORY_SQL}}}
FROM flag_a WHERE is_orphan"""

_COUNTS = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS},
c AS (SELECT
  (SELECT count(*) FROM raw_patients WHERE ({PATIENT_REASON_SQL}) IS NOT NULL) AS p_rej,
  (SELECT count(*) FROM valid_p) AS p_valid,
  (SELECT count(*) FROM kept_p) AS p_kept,
  (SELECT count(*) FROM raw_admissions WHERE ({ADMISSION_REASON_SQL}) IS NOT NULL) AS a_rej,
  (SELECT count(*) FROM valid_a) AS a_valid,
  (SELECT count(*) FROM kept_a) AS a_kept,
  (SELECT count(*) FROM flag_a WHERE is_orphan) AS a_orph)"""

QUALITY_SUMMARY_SQL = f"""{_COUNTS}
SELECT 'patients' AS dimension, CAST(p_kept + p_rej AS INTEGER) AS total,
       CAST(p_kept AS INTEGER) AS valid, CAST(p_rej AS INTEGER) AS rejected,
       coalesce(p_rej / nullif(p_kept + p_rej, 0), 0.0) AS rejection_rate FROM c
UNION ALL
SELECT 'admissions', CAST(a_kept + a_rej + a_orph AS INTEGER), CAST(a_kept AS INTEGER),
       CAST(a_rej + a_orph AS INTEGER),
       coalesce((a_rej + a_orph) / nullif(a_kept + a_rej + a_orph, 0), 0.0) FROM c"""

RUN_STATS_SQL = f"""{_COUNTS}
SELECT CAST(p_kept + a_kept AS INTEGER) AS records_processed,
       CAST(p_rej + a_rej + a_orph AS INTEGER) AS records_rejected,
       0 AS images_processed FROM c"""

INGEST_FUNNEL_SQL = f"""{_COUNTS}
SELECT * FROM (VALUES
  ('patients', 'raw', (SELECT p_rej + p_valid FROM c)),
  ('patients', 'rejected', (SELECT p_rej FROM c)),
  ('patients', 'duplicate', (SELECT p_valid - p_kept FROM c)),
  ('patients', 'orphan', 0),
  ('patients', 'kept', (SELECT p_kept FROM c)),
  ('admissions', 'raw', (SELECT a_rej + a_valid FROM c)),
  ('admissions', 'rejected', (SELECT a_rej FROM c)),
  ('admissions', 'duplicate', (SELECT a_valid - a_kept - a_orph FROM c)),
  ('admissions', 'orphan', (SELECT a_orph FROM c)),
  ('admissions', 'kept', (SELECT a_kept FROM c))) AS t(entity, outcome, rows)"""

ADMISSIONS_BY_DEPARTMENT_SQL = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS}
SELECT department, count(*) AS count FROM kept_a GROUP BY department ORDER BY count DESC"""

ADMISSIONS_BY_MONTH_SQL = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS}
SELECT strftime(try_cast(rtrim(admission_date, chr(13) || chr(10)) AS DATE), '%Y-%m') AS month,
       count(*) AS count
FROM kept_a GROUP BY month ORDER BY month NULLS FIRST"""

ADMISSIONS_BY_DIAGNOSIS_CATEGORY_SQL = f"""WITH {_KEPT_PATIENTS}, {_KEPT_ADMISSIONS}
SELECT {CATEGORY_SQL} AS diagnosis_category, count(*) AS count
FROM kept_a GROUP BY diagnosis_category ORDER BY count DESC"""

CSV_CONTRACT_SCAN_SQL = """
SELECT 'patients' AS entity, source_file, count(*) AS row_count,
       count(*) FILTER (WHERE external_id IS NULL) AS null_id_count
FROM raw_patients GROUP BY source_file
UNION ALL
SELECT 'admissions', source_file, count(*), count(*) FILTER (WHERE patient_external_id IS NULL)
FROM raw_admissions GROUP BY source_file"""

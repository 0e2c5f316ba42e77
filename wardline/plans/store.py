"""Patient store jobs: batch-ordered merges, nested documents and paged reads.

Inbox batches apply in ready order. The flat store tables (patients,
admissions, radiographs) are the source of truth; the nested document is
assembled from them on demand, and counts and pages read the flat tables
directly, which gives the same rows as unnesting the documents without
building them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import records as R
from wardline.operators import images as I
from wardline.operators import store as S
from wardline.operators.paging import page
from wardline.plans.records import DEFAULT_AS_OF, raw_admissions, raw_patients
from wardline.sources.tables import read_table

DEFAULT_LOOKUP_IDS = ("HOSP-000007", "HOSP-999999", "hosp-000007")


def batched(spark: SparkSession, root: str) -> S.BatchedRecords:
    return S.BatchedRecords(raw_patients(spark, root), raw_admissions(spark, root))


def _new_store(spark: SparkSession):
    from wardline.plans.etl import Store
    from wardline.session import fresh_dir

    return Store(spark, fresh_dir(spark, "store"))


def upsert_patients(spark: SparkSession, root: str) -> DataFrame:
    """The patient store after every ready batch, written keyed by external_id."""
    return _new_store(spark).commit("patients", batched(spark, root).upserted_patients(),
                                    "batches", key=("external_id",))


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: patients upserted as new and patients matched and rewritten."""
    return batched(spark, root).upsert_counts()


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each patient's record, so that past states can be looked up after later batches overwrote them."""
    return batched(spark, root).patient_versions()


def replace_admissions(spark: SparkSession, root: str) -> DataFrame:
    """The admission store after every ready batch, written keyed by patient, date, department.

    Only the admission table is written; radiographs are a separate table
    and stay untouched.
    """
    stored = batched(spark, root).stored_admissions()
    written = _new_store(spark).commit(
        "admissions", stored, "batches", key=("patient_external_id", "admission_date", "department"))
    return written.select("patient_external_id", "admission_date", "department", "discharge_date",
                          "diagnosis_code", "diagnosis_category", "status", S.BATCH)


def insert_only_patients(spark: SparkSession, root: str) -> DataFrame:
    return batched(spark, root).insert_outcomes()


def attached_radiographs(spark: SparkSession, root: str, patients: DataFrame) -> DataFrame:
    ingested = I.ingest(read_table(spark, root, "radiograph_uploads"))
    return I.attach(ingested, patients.select("external_id"))


def store_tables(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF):
    """(patients with age, admissions, attached radiographs) of the store."""
    b = batched(spark, root)
    patients = b.upserted_patients().withColumn(
        "age", R.patient_age(F.col("birth_date"), F.lit(as_of)))
    admissions = b.stored_admissions()
    radiographs = attached_radiographs(spark, root, patients).filter(F.col("attached"))
    return patients, admissions, radiographs


def nest_patient_documents(spark: SparkSession, root: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return S.nest_documents(*store_tables(spark, root, as_of))


def unnest_admissions(spark: SparkSession, root: str) -> DataFrame:
    return batched(spark, root).stored_admissions().select(
        "patient_external_id", "admission_date", "department", "discharge_date",
        "diagnosis_code", "diagnosis_category", "status")


def total_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored patients, embedded admissions and radiographs, counted on the flat tables."""
    patients, admissions, radiographs = store_tables(spark, root)
    tagged = (patients.select(F.lit("patients").alias("t"))
              .unionByName(admissions.select(F.lit("admissions").alias("t")))
              .unionByName(radiographs.select(F.lit("radiographs").alias("t"))))
    return tagged.agg(*[F.count_if(F.col("t") == name).alias(name)
                        for name in ("patients", "admissions", "radiographs")])


def page_patients(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    b = batched(spark, root)
    counts = b.stored_admissions().groupBy(F.col("patient_external_id").alias("external_id")).agg(
        F.count(F.lit(1)).cast("int").alias("admissions_count"))
    rows = page(b.upserted_patients(), [F.asc("external_id")], limit, offset)
    return rows.join(counts, "external_id", "left").select(
        "external_id", "name", "birth_date", "gender", "blood_type",
        F.coalesce(F.col("admissions_count"), F.lit(0)).alias("admissions_count"),
        "total").orderBy("external_id")


def page_admissions(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    rows = unnest_admissions(spark, root).select(
        "patient_external_id", "admission_date", "department", "status", "diagnosis_category")
    return page(rows, [F.asc("patient_external_id"), F.asc("admission_date"),
                       F.asc("department")], limit, offset)


def patient_lookup(spark: SparkSession, root: str, ids=DEFAULT_LOOKUP_IDS,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The documents of the requested ids (exact match); unknown ids give nothing.

    ``ids`` is a list of external ids, or a DataFrame with an external_id
    column for many ids. The ids restrict the flat tables before anything is
    grouped (a filter for a list, a semi-join for a DataFrame), so only the
    requested patients' children are read into documents.
    """
    patients, admissions, radiographs = store_tables(spark, root, as_of)
    if isinstance(ids, DataFrame):
        wanted = ids.select("external_id").distinct()

        def only(df, key):
            return df.join(wanted.withColumnRenamed("external_id", key), key, "left_semi")
    else:
        values = sorted(set(ids))

        def only(df, key):
            return df.filter(F.col(key).isin(*values))
    docs = S.nest_documents(only(patients, "external_id"),
                            only(admissions, "patient_external_id"),
                            only(radiographs, "patient_external_id"))
    return docs.select("external_id", "name", "age",
                       F.size("admissions").cast("int").alias("admissions_count"),
                       F.size("radiographs").cast("int").alias("radiographs_count"))


# ---------------------------------------------------------------- DuckDB SQL
def _batched_cte():
    from wardline.plans.records import ADMISSION_REASON_SQL, CATEGORY_SQL, PATIENT_REASON_SQL

    folder = "regexp_extract(source_file, '^(.*)/[^/]*$', 1)"
    return f"""pb AS (SELECT {folder} AS batch_folder, max(file_arrived_at) AS p FROM raw_patients GROUP BY 1),
ab AS (SELECT {folder} AS batch_folder, max(file_arrived_at) AS a FROM raw_admissions GROUP BY 1),
batches AS (SELECT batch_folder, greatest(p, a) AS ready_at FROM pb JOIN ab USING (batch_folder)),
kept_p AS (SELECT * EXCLUDE (rn) FROM (
  SELECT {folder} AS batch_folder, external_id, trim(name, ' ') AS name, birth_date, gender, blood_type,
    row_number() OVER (PARTITION BY {folder}, external_id ORDER BY trim(name, ' ') NULLS FIRST,
      birth_date NULLS FIRST, gender NULLS FIRST, blood_type NULLS FIRST) AS rn
  FROM raw_patients WHERE ({PATIENT_REASON_SQL}) IS NULL
    AND {folder} IN (SELECT batch_folder FROM batches)) WHERE rn = 1),
kept_pb AS (SELECT * FROM kept_p JOIN batches USING (batch_folder)),
dedup_a AS (SELECT * EXCLUDE (rn) FROM (
  SELECT {folder} AS batch_folder, patient_external_id, admission_date,
    trim(department, ' ') AS department, discharge_date, diagnosis_code, diagnosis_description, status,
    row_number() OVER (PARTITION BY {folder}, patient_external_id, admission_date, trim(department, ' ')
      ORDER BY discharge_date NULLS FIRST, diagnosis_code NULLS FIRST,
               diagnosis_description NULLS FIRST, status NULLS FIRST, source_file) AS rn
  FROM raw_admissions WHERE ({ADMISSION_REASON_SQL}) IS NULL
    AND {folder} IN (SELECT batch_folder FROM batches)) WHERE rn = 1),
kept_a AS (SELECT d.*, {CATEGORY_SQL} AS diagnosis_category FROM dedup_a d
  WHERE EXISTS (SELECT 1 FROM kept_p k WHERE k.batch_folder = d.batch_folder
                AND k.external_id = d.patient_external_id)),
last_b AS (SELECT external_id, (list(batch_folder ORDER BY ready_at DESC, batch_folder DESC))[1] AS last_batch,
                  (list(batch_folder ORDER BY ready_at, batch_folder))[1] AS first_batch
           FROM kept_pb GROUP BY external_id),
store_p AS (SELECT external_id,
    (list(name ORDER BY ready_at DESC, batch_folder DESC))[1] AS name,
    (list(birth_date ORDER BY ready_at DESC, batch_folder DESC))[1] AS birth_date,
    (list(gender ORDER BY ready_at DESC, batch_folder DESC))[1] AS gender,
    (list(blood_type ORDER BY ready_at DESC, batch_folder DESC))[1] AS blood_type,
    min(ready_at) AS created_at, max(ready_at) AS updated_at, CAST(count(*) AS INTEGER) AS batches
  FROM kept_pb GROUP BY external_id),
store_a AS (SELECT a.* FROM kept_a a JOIN last_b l
  ON a.patient_external_id = l.external_id AND a.batch_folder = l.last_batch)"""


UPSERT_PATIENTS_SQL = f"WITH {_batched_cte()} SELECT * FROM store_p"

PATIENT_HISTORY_SQL = f"""WITH {_batched_cte()},
sent AS (SELECT *, row_number() OVER w AS nth, lag(name) OVER w AS n0, lag(birth_date) OVER w AS b0, lag(gender) OVER w AS g0,
           lag(blood_type) OVER w AS t0
         FROM kept_pb WINDOW w AS (PARTITION BY external_id ORDER BY ready_at, batch_folder)),
diffs AS (SELECT *, CASE WHEN nth = 1 THEN [] ELSE list_filter([
            CASE WHEN name IS DISTINCT FROM n0 THEN 'name' END, CASE WHEN birth_date IS DISTINCT FROM b0 THEN 'birth_date' END,
            CASE WHEN gender IS DISTINCT FROM g0 THEN 'gender' END,
            CASE WHEN blood_type IS DISTINCT FROM t0 THEN 'blood_type' END], lambda x: x IS NOT NULL) END AS changed_fields FROM sent)
SELECT external_id, row_number() OVER v AS version, name, birth_date, gender, blood_type, ready_at AS valid_from,
       lead(ready_at) OVER v AS valid_to, changed_fields
FROM diffs WHERE nth = 1 OR len(changed_fields) > 0
WINDOW v AS (PARTITION BY external_id ORDER BY ready_at, batch_folder)"""

REPLACE_ADMISSIONS_SQL = f"""WITH {_batched_cte()}
SELECT patient_external_id, admission_date, department, discharge_date, diagnosis_code,
       diagnosis_category, status, batch_folder FROM store_a"""

INSERT_ONLY_PATIENTS_SQL = f"""WITH {_batched_cte()}
SELECT k.batch_folder, k.external_id,
       CASE WHEN k.batch_folder = l.first_batch THEN 'inserted' ELSE 'conflict' END AS outcome
FROM kept_pb k JOIN last_b l USING (external_id)"""

UNNEST_ADMISSIONS_SQL = f"""WITH {_batched_cte()}
SELECT patient_external_id, admission_date, department, discharge_date, diagnosis_code,
       diagnosis_category, status FROM store_a"""

PAGE_PATIENTS_SQL = f"""WITH {_batched_cte()}
SELECT p.external_id, name, birth_date, gender, blood_type,
       CAST((SELECT count(*) FROM store_a a WHERE a.patient_external_id = p.external_id) AS INTEGER)
         AS admissions_count,
       (SELECT count(*) FROM store_p) AS total
FROM store_p p ORDER BY p.external_id LIMIT 50"""

PAGE_ADMISSIONS_SQL = f"""WITH {_batched_cte()}
SELECT patient_external_id, admission_date, department, status, diagnosis_category,
       (SELECT count(*) FROM store_a) AS total
FROM store_a ORDER BY patient_external_id, admission_date, department LIMIT 50"""


IMAGE_INGEST_CTE = r"""ing0 AS (
  SELECT DISTINCT path, modification_time, length, regexp_extract(path, '[^/]*$') AS filename,
    CASE WHEN NOT suffix(lower(regexp_extract(path, '[^/]*$')), '.png') THEN 'not png'
         WHEN NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^HOSP-[0-9]{6}_') THEN 'no patient prefix'
         WHEN NOT coalesce(starts_with(hex(content), '89504E470D0A1A0A'), false) THEN 'bad signature'
    END AS skip_reason
  FROM radiograph_uploads
  WHERE starts_with(path, 'landing/radiographs/') AND NOT contains(substr(path, 21), '/')),
ing AS (
  SELECT path, modification_time, filename,
    CASE WHEN skip_reason IS NULL THEN substr(filename, 1, 11) END AS patient_external_id,
    CASE WHEN skip_reason IS NULL THEN substr(filename, 1, 11) || '/' || filename END AS object_key,
    CASE WHEN skip_reason IS NULL THEN length END AS file_size_bytes, skip_reason
  FROM ing0),
adm AS (SELECT * FROM ing WHERE skip_reason IS NULL),
synced AS (SELECT object_key, CAST(count(*) AS INTEGER) AS versions,
    (list(file_size_bytes ORDER BY modification_time DESC, path DESC))[1] AS stored_length,
    max(modification_time) AS stored_modification_time, min(modification_time) AS first_seen,
    CAST(count(*) - 1 AS INTEGER) AS overwritten
  FROM adm GROUP BY object_key),
firsts AS (SELECT object_key,
    (list(patient_external_id ORDER BY modification_time, path))[1] AS patient_external_id,
    (list(filename ORDER BY modification_time, path))[1] AS original_filename,
    (list(file_size_bytes ORDER BY modification_time, path))[1] AS file_size_bytes,
    min(modification_time) AS ingested_at
  FROM adm GROUP BY object_key)"""


def _store_with_images():
    return f"""{_batched_cte()}, {IMAGE_INGEST_CTE},
attached AS (SELECT f.* FROM firsts f WHERE f.patient_external_id IN (SELECT external_id FROM store_p))"""


TOTAL_COUNTS_SQL = f"""WITH {_store_with_images()}
SELECT (SELECT count(*) FROM store_p) AS patients, (SELECT count(*) FROM store_a) AS admissions,
       (SELECT count(*) FROM attached) AS radiographs"""

_AS_OF = "DATE '2026-01-01'"
PATIENT_LOOKUP_SQL = f"""WITH {_store_with_images()}
SELECT p.external_id, p.name,
  CAST(floor(((year({_AS_OF}) - year(b)) * 12 + month({_AS_OF}) - month(b)
    + CASE WHEN day({_AS_OF}) = day(b)
             OR (day({_AS_OF}) = day(last_day({_AS_OF})) AND day(b) = day(last_day(b)))
           THEN 0 ELSE (day({_AS_OF}) - day(b)) / 31.0 END) / 12) AS INTEGER) AS age,
  CAST((SELECT count(*) FROM store_a a WHERE a.patient_external_id = p.external_id) AS INTEGER)
    AS admissions_count,
  CAST((SELECT count(*) FROM attached r WHERE r.patient_external_id = p.external_id) AS INTEGER)
    AS radiographs_count
FROM (SELECT *, try_cast(rtrim(birth_date, chr(13) || chr(10)) AS DATE) AS b FROM store_p) p
WHERE p.external_id IN ('HOSP-000007', 'HOSP-999999', 'hosp-000007')"""

UPSERT_COUNTS_SQL = f"""WITH {_batched_cte()}
SELECT k.batch_folder, count(*) FILTER (WHERE k.batch_folder = l.first_batch) AS upserted,
       count(*) FILTER (WHERE k.batch_folder <> l.first_batch) AS modified
FROM kept_pb k JOIN last_b l USING (external_id) GROUP BY k.batch_folder"""

NEST_PATIENT_DOCUMENTS_SQL = f"""WITH {_store_with_images()}
SELECT p.external_id, p.name, p.birth_date, p.gender, p.blood_type,
  CAST(floor(((year({_AS_OF}) - year(b)) * 12 + month({_AS_OF}) - month(b)
    + CASE WHEN day({_AS_OF}) = day(b)
             OR (day({_AS_OF}) = day(last_day({_AS_OF})) AND day(b) = day(last_day(b)))
           THEN 0 ELSE (day({_AS_OF}) - day(b)) / 31.0 END) / 12) AS INTEGER) AS age,
  coalesce((SELECT list({{'admission_date': a.admission_date, 'discharge_date': a.discharge_date,
                         'department': a.department, 'diagnosis_code': a.diagnosis_code,
                         'diagnosis_description': a.diagnosis_description, 'status': a.status,
                         'diagnosis_category': a.diagnosis_category}}
                        ORDER BY a.admission_date, a.department)
            FROM store_a a WHERE a.patient_external_id = p.external_id), []) AS admissions,
  coalesce((SELECT list({{'object_key': r.object_key, 'original_filename': r.original_filename,
                         'file_size_bytes': r.file_size_bytes, 'ingested_at': r.ingested_at}}
                        ORDER BY r.object_key)
            FROM attached r WHERE r.patient_external_id = p.external_id), []) AS radiographs,
  p.created_at, p.updated_at
FROM (SELECT *, try_cast(rtrim(birth_date, chr(13) || chr(10)) AS DATE) AS b FROM store_p) p"""

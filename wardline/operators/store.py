"""Patient and admission stores built from ordered batches.

A batch is one inbox folder holding both a patients and an admissions file;
it is ready at the later of the two arrival times, ties broken by folder
name. Applying batches one by one in that order is equivalent to one
aggregation per key that keeps the values of the last batch, so the whole
history is replayed with a single shuffle instead of one job per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.records import RecordRun, enrich_admissions

BATCH = "batch_folder"
PATIENT_VALUES = ("name", "birth_date", "gender", "blood_type")


def batch_folder(source_file):
    """The folder part of a source file path."""
    return F.regexp_extract(source_file, r"^(.*)/[^/]*$", 1)


def ready_batches(raw_patients: DataFrame, raw_admissions: DataFrame) -> DataFrame:
    """batch_folder and ready_at for every folder that holds both files."""
    def arrivals(df, name):
        return df.groupBy(batch_folder(F.col("source_file")).alias(BATCH)).agg(
            F.max("file_arrived_at").alias(name))

    both = arrivals(raw_patients, "_p").join(arrivals(raw_admissions, "_a"), BATCH)
    return both.select(BATCH, F.greatest("_p", "_a").alias("ready_at"))


def batch_order():
    """The order in which batches apply."""
    return F.struct(F.col("ready_at"), F.col(BATCH))


class BatchedRecords:
    """A record run per ready batch, all batches in one set of plans."""

    def __init__(self, raw_patients: DataFrame, raw_admissions: DataFrame):
        self.batches = ready_batches(raw_patients, raw_admissions)

        def in_batches(df):
            return df.withColumn(BATCH, batch_folder(F.col("source_file"))).join(
                self.batches.select(BATCH), BATCH, "left_semi")

        self.run = RecordRun(in_batches(raw_patients), in_batches(raw_admissions), batch=(BATCH,))
        self.kept_patients = self.run.patients.join(self.batches, BATCH)

    def upserted_patients(self) -> DataFrame:
        """The patient store after applying every batch in order."""
        c = F.col
        last = F.max_by(F.struct(*[c(v) for v in PATIENT_VALUES]), batch_order())
        store = self.kept_patients.groupBy("external_id").agg(
            last.alias("_v"), F.min("ready_at").alias("created_at"),
            F.max("ready_at").alias("updated_at"), F.count(F.lit(1)).cast("int").alias("batches"))
        return store.select("external_id", *[c(f"_v.{v}").alias(v) for v in PATIENT_VALUES],
                            "created_at", "updated_at", "batches")

    def patient_versions(self) -> DataFrame:
        """Every version of each patient's record, with the time it was valid and the fields that changed.

        A batch that sends an equal record begins no version. The windows hold one row per patient and batch.
        """
        c = F.col
        in_order = Window.partitionBy("external_id").orderBy("ready_at", BATCH)
        before = F.lag(F.struct(*PATIENT_VALUES)).over(in_order)
        changed = F.array_compact(F.array(*[F.when(~c(v).eqNullSafe(c("_before")[v]), F.lit(v)) for v in PATIENT_VALUES]))
        versions = self.kept_patients.withColumn("_before", before).withColumn(
            "changed_fields", F.when(c("_before").isNull(), F.array().cast("array<string>")).otherwise(changed)).filter(
            c("_before").isNull() | (F.size("changed_fields") > 0))
        return versions.select(
            "external_id", F.row_number().over(in_order).alias("version"), *PATIENT_VALUES, c("ready_at").alias("valid_from"),
            F.lead("ready_at").over(in_order).alias("valid_to"), "changed_fields")

    def first_and_last_batch(self) -> DataFrame:
        """Per kept patient id, the first and last batch that kept it."""
        return self.kept_patients.groupBy("external_id").agg(
            F.min_by(F.col(BATCH), batch_order()).alias("first_batch"),
            F.max_by(F.col(BATCH), batch_order()).alias("last_batch"))

    def stored_admissions(self) -> DataFrame:
        """Each patient's admissions as replaced by the last batch that kept the patient."""
        last = self.first_and_last_batch().select(
            F.col("external_id").alias("patient_external_id"), F.col("last_batch").alias(BATCH))
        kept = enrich_admissions(self.run.kept_admissions)
        return kept.join(last, [BATCH, "patient_external_id"], "left_semi").select(
            "patient_external_id", "admission_date", "department", "discharge_date",
            "diagnosis_code", "diagnosis_description", "diagnosis_category", "status", BATCH)

    def insert_outcomes(self) -> DataFrame:
        """Insert-only store: inserted in the first batch keeping an id, conflict after.

        The window is partitioned by patient id over per-batch kept rows, so
        a group holds at most one row per batch.
        """
        first = F.min(batch_order()).over(Window.partitionBy("external_id"))
        return self.kept_patients.select(
            BATCH, "external_id",
            F.when(batch_order() == first, F.lit("inserted")).otherwise(F.lit("conflict"))
            .alias("outcome"))

    def upsert_counts(self) -> DataFrame:
        """Per batch: ids upserted as new and ids matched (every match rewrites updated_at)."""
        outcomes = self.insert_outcomes()
        return outcomes.groupBy(BATCH).agg(
            F.count_if(F.col("outcome") == "inserted").alias("upserted"),
            F.count_if(F.col("outcome") == "conflict").alias("modified"))


# The arrays of a patient document.
ADMISSIONS_TYPE = ("array<struct<admission_date:string,discharge_date:string,department:string,"
                   "diagnosis_code:string,diagnosis_description:string,status:string,"
                   "diagnosis_category:string>>")
RADIOGRAPHS_TYPE = ("array<struct<object_key:string,original_filename:string,"
                    "file_size_bytes:bigint,ingested_at:timestamp>>")


def nest_documents(patients: DataFrame, admissions: DataFrame, radiographs: DataFrame) -> DataFrame:
    """One document per patient with sorted admissions and radiographs arrays.

    The children are collected per patient (collect_list merges partial
    lists map-side) and joined to the patients on the key. The flat tables
    stay the source of truth; readers that only count or page go to them.
    """
    c = F.col
    adm = admissions.groupBy(c("patient_external_id").alias("external_id")).agg(
        F.array_sort(F.collect_list(F.struct(
            "admission_date", "department", "discharge_date", "diagnosis_code",
            "diagnosis_description", "status", "diagnosis_category"))).alias("_adm"))
    rad = radiographs.groupBy(c("patient_external_id").alias("external_id")).agg(
        F.array_sort(F.collect_list(F.struct(
            "object_key", "original_filename", "file_size_bytes", "ingested_at"))).alias("_rad"))
    docs = patients.join(adm, "external_id", "left").join(rad, "external_id", "left")
    admissions_col = F.transform(
        F.coalesce(c("_adm"), F.array()),
        lambda a: F.struct(a["admission_date"].alias("admission_date"),
                           a["discharge_date"].alias("discharge_date"),
                           a["department"].alias("department"),
                           a["diagnosis_code"].alias("diagnosis_code"),
                           a["diagnosis_description"].alias("diagnosis_description"),
                           a["status"].alias("status"),
                           a["diagnosis_category"].alias("diagnosis_category"))).cast(ADMISSIONS_TYPE)
    radiographs_col = F.coalesce(c("_rad"), F.array()).cast(RADIOGRAPHS_TYPE)
    return docs.select(
        "external_id", "name", "birth_date", "gender", "blood_type", "age",
        admissions_col.alias("admissions"), radiographs_col.alias("radiographs"),
        "created_at", "updated_at")


def unnest_admissions(documents: DataFrame) -> DataFrame:
    """One row per embedded admission with its parent id; empty arrays give none."""
    return documents.select(F.col("external_id").alias("patient_external_id"),
                            F.inline("admissions")).select(
        "patient_external_id", "admission_date", "department", "discharge_date",
        "diagnosis_code", "diagnosis_category", "status")


def unnest_radiographs(documents: DataFrame) -> DataFrame:
    """One row per embedded radiograph with its parent id."""
    return documents.select(F.col("external_id").alias("patient_external_id"),
                            F.inline("radiographs"))

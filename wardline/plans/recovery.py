"""Filling a store at its first start, and taking quarantined admissions back once their patient is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.records import ADMISSION_FIELDS
from wardline.operators.records import ORPHAN_REASON, enrich_admissions
from wardline.plans.etl import ADMISSION_KEY, run_etl
from wardline.plans.radiographs import run_radiograph_intake, uploads
from wardline.plans.records import raw_admissions, raw_patients
from wardline.plans.store import batched
from wardline.session import fresh_dir
from wardline.sources.buckets import Store


def recover_orphans(store: Store, run_id: str) -> DataFrame:
    """Check all quarantined orphan admissions and store those whose patient is known by now.

    Returns one row per distinct orphan with its outcome: waiting (no such patient yet), duplicate (the
    admission is stored already) or recovered. The quarantine keeps its rows, so waiting orphans are
    checked again next time; recovered ones are then duplicates, and a second recovery adds nothing.
    """
    rest = [f for f in ADMISSION_FIELDS if f not in ADMISSION_KEY]
    quarantined = store.read("rejected_records").filter(
        (F.col("entity") == "admissions") & (F.col("rejection_reason") == ORPHAN_REASON)).select(
        "pipeline_run_id", *(F.col("raw_data").getItem(f).alias(f) for f in ADMISSION_FIELDS))
    # One row an admission, with the fields of one of its quarantined rows; combined before the shuffle.
    orphans = quarantined.groupBy(*ADMISSION_KEY).agg(
        F.countDistinct("pipeline_run_id").cast("int").alias("batches"), F.min(F.struct(*rest)).alias("fields"))
    patients = store.current("patients").select(F.col("external_id").alias("patient_external_id"), F.lit(True).alias("known"))
    admissions = store.current("admissions").select(*ADMISSION_KEY, F.lit(True).alias("stored"))
    outcome = (F.when(F.col("known").isNull(), "waiting").when(F.col("stored"), "duplicate").otherwise("recovered"))
    checked = store.commit("orphan_outcomes", orphans.join(patients, "patient_external_id", "left").join(
        admissions, list(ADMISSION_KEY), "left").select(*ADMISSION_KEY, "batches", outcome.alias("outcome"), "fields"), run_id)

    found = enrich_admissions(checked.filter(F.col("outcome") == "recovered").select(*ADMISSION_KEY, "fields.*"))
    buckets = store.touched(found, "patient_external_id")
    if buckets:
        stored = store.current("admissions", buckets)
        store.commit_changes(run_id, {"admissions": (stored.unionByName(found), ADMISSION_KEY)}, buckets)
    return checked.drop("fields")


def store_of_batches(spark: SparkSession, root: str) -> Store:
    """A store as all ready batches leave it, each batch's orphans quarantined under its folder."""
    store, records = Store(spark, fresh_dir(spark, "store")), batched(spark, root)
    rejected = records.run.rejected_records().select("*", F.col("batch_folder").alias("pipeline_run_id")).drop("batch_folder")
    store.write_run_partition("rejected_records", rejected)
    everywhere = list(range(store.buckets))
    store.commit_changes("batches", {
        "patients": (records.upserted_patients(), ("external_id",)),
        "admissions": (records.stored_admissions().drop("batch_folder"), ADMISSION_KEY)}, everywhere)
    return store


def recover_orphan_admissions(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of each orphan admission after all ready batches are in."""
    return recover_orphans(store_of_batches(spark, root), "recovery")


def start_up(store: Store, patients: DataFrame, admissions: DataFrame, uploads_df: DataFrame) -> list[tuple]:
    """Load records, images and attachments into a store; a store that has patients keeps its records.

    Returns (part, skipped, added, present, orphans) for each part.
    """
    def rows(table: str) -> int:
        found = store.current(table)
        return 0 if found is None else found.count()

    load = run_etl(store.spark, patients, admissions, store, trigger_type="bootstrap", skip_if_loaded=True)
    skipped, added = "skipped" in load, load.get("rows", {"patients": 0, "admissions": 0})
    before = rows("images"), rows("radiographs")
    intake = run_radiograph_intake(store.spark, uploads_df, store.current("patients").select("external_id"), store).first()
    images, attached = rows("images") - before[0], rows("radiographs") - before[1]
    return [("patients", skipped, added["patients"], 0, 0), ("admissions", skipped, added["admissions"], 0, 0),
            ("images", False, images, intake["stored_keys"] - images, 0),
            ("radiographs", False, attached, intake["attached"] - attached, intake["orphans"])]


def start_up_load(spark: SparkSession, root: str) -> DataFrame:
    """What two starts on the same input add to an empty store."""
    store, given = Store(spark, fresh_dir(spark, "store")), (raw_patients(spark, root), raw_admissions(spark, root), uploads(spark, root))
    rows = [(start, *row) for start in ("cold", "warm") for row in start_up(store, *given)]
    return spark.createDataFrame(rows, "start string, part string, skipped boolean, added long, present long, orphans long")

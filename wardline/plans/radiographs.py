"""Radiograph intake and read jobs over the upload table and the patient store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import images as I
from wardline.operators.numbering import number_within
from wardline.operators.paging import page
from wardline.plans import store as store_sql
from wardline.plans.store import batched
from wardline.session import fresh_dir
from wardline.sources.buckets import Store
from wardline.sources.tables import read_table

IMAGE_BYTES = "image_bytes"
# Probabilities are kept as entries, since tables with maps can't be compared.
CLASSIFICATION_TYPE = ("struct<predicted_class:string,probabilities:array<struct<key:string,value:double>>,model_version:string,"
                       "decision_rule:string,predicted_at:timestamp,version_time:timestamp,runs:int>")


def uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "radiograph_uploads")


def ingested(spark: SparkSession, root: str) -> DataFrame:
    return I.ingest(uploads(spark, root))


def image_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingested(spark, root)


def _new_store(spark: SparkSession) -> Store:
    return Store(spark, fresh_dir(spark, "store"))


def image_sync(spark: SparkSession, root: str) -> DataFrame:
    """Per object key: versions and the stored (latest) one; the bytes are written keyed by key."""
    ing = ingested(spark, root)
    synced = I.sync(ing)
    store_images(_new_store(spark), uploads(spark, root), synced, "sync")
    return synced.drop("stored_path")


def store_images(store: Store, uploads_df: DataFrame, synced: DataFrame, run_id: str) -> None:
    """Store the latest version of each object key; an older upload that comes late replaces nothing.

    ``images`` has one small row a key with the digest of its bytes. The bytes lie in ``image_bytes``, once for
    each digest whatever the number of keys and versions with the same picture, and are never copied again.
    """
    latest = synced.select("object_key", F.col("stored_path").alias("path"),
                           F.col("stored_modification_time").alias("modification_time"))
    hashed = uploads_df.select("path", "modification_time", "length", F.sha2("content", 256).alias("digest"))
    incoming = store.commit("incoming_images", latest.join(hashed, ["path", "modification_time"]).select(
        "object_key", "path", "modification_time", "length", "digest"), run_id)
    new = incoming.groupBy("digest").agg(F.min(F.struct("path", "modification_time")).alias("file")).select("digest", "file.*")
    known = store.read(IMAGE_BYTES)
    if known is not None:
        new = new.join(known.filter(F.col("pipeline_run_id") != run_id).select("digest"), "digest", "left_anti")
    store.write_run_partition(IMAGE_BYTES, uploads_df.select("path", "modification_time", "content").join(
        new, ["path", "modification_time"]).select("digest", "content", F.lit(run_id).alias("pipeline_run_id")))
    buckets = store.touched(incoming, "object_key")
    stored = store.current("images", buckets)
    versions = incoming if stored is None else stored.unionByName(incoming)
    newest = versions.groupBy("object_key").agg(
        F.max(F.struct("modification_time", "path", "length", "digest")).alias("image")).select("object_key", "image.*")
    store.commit_changes(run_id, {"images": (newest, ("object_key",))}, buckets)


def image_bytes(store: Store, keys: DataFrame | None = None) -> DataFrame:
    """Stored images with their bytes; only those of ``keys`` (column object_key) if given."""
    images = store.current("images")
    if keys is not None:
        images = images.join(keys.select("object_key"), "object_key", "left_semi")
    return images.join(store.read(IMAGE_BYTES).select("digest", "content"), "digest")


def stored_images(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Latest bytes per object key; only of ``keys`` if given."""
    latest = I.sync(ingested(spark, root))
    if keys is not None:
        latest = latest.join(keys, "object_key", "left_semi")
    return I.stored_images(uploads(spark, root), latest)


def attach_to_patients(store: Store, attached: DataFrame, run_id: str) -> None:
    """Add attached images to ``radiographs``, unclassified; keys already stored stay as they are."""
    new = attached.filter(F.col("attached")).withColumn("classification", F.lit(None).cast(CLASSIFICATION_TYPE))
    # Written first: finding the buckets and sorting by key would each go through the uploads again.
    new = store.commit("new_radiographs", new, run_id)
    buckets = store.touched(new, "object_key")
    stored = store.current("radiographs", buckets)
    if stored is not None:
        new = stored.unionByName(new.join(stored.select("object_key"), "object_key", "left_anti"))
    store.commit_changes(run_id, {"radiographs": (new, ("object_key",))}, buckets)


def attach_radiographs(spark: SparkSession, root: str) -> DataFrame:
    patients = batched(spark, root).upserted_patients().select("external_id")
    return I.attach(ingested(spark, root), patients)


def run_radiograph_intake(spark: SparkSession, uploads_df: DataFrame, patient_ids: DataFrame,
                          store: Store, run_id: str | None = None) -> DataFrame:
    """Admit uploads, store latest bytes and first-write metadata, record the run.

    Writes the image store (keyed by object_key), the radiograph metadata
    of attached images (insert-only: keys already stored keep their first
    metadata), the skipped files with their reasons and the orphan images;
    the run ledger gets images_processed = admitted files. Returns the
    one-row summary.
    """
    run_id = run_id or str(uuid.uuid4())
    store.event(run_id, "start", "radiograph_intake", "running",
                {"records_processed": 0, "records_rejected": 0, "images_processed": 0})
    try:
        ing = store.commit("uploads_seen", I.ingest(uploads_df), run_id)
        synced = I.sync(ing)
        store_images(store, uploads_df, synced, run_id)
        attached = I.attach(ing, patient_ids)
        attach_to_patients(store, attached, run_id)
        store.append("skipped_uploads", ing.filter(F.col("skip_reason").isNotNull())
                     .withColumn("run_id", F.lit(run_id)))
        store.append("orphan_images", attached.filter(~F.col("attached"))
                     .withColumn("run_id", F.lit(run_id)))
        summary = store.commit("intake_summary", I.intake_summary(ing, synced, attached), run_id)
        row = summary.select("admitted", "skipped").first()
        store.event(run_id, "finish", None, "success",
                    {"records_processed": 0, "records_rejected": int(row.skipped),
                     "images_processed": int(row.admitted)})
        return summary
    except Exception as exc:
        store.event(run_id, "finish", None, "failed", error=f"{type(exc).__name__}: {exc}")
        raise


def radiograph_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole intake over all uploads into a fresh store; one summary row."""
    patients = batched(spark, root).upserted_patients().select("external_id")
    return run_radiograph_intake(spark, uploads(spark, root), patients, _new_store(spark))


def unnest_radiographs(spark: SparkSession, root: str) -> DataFrame:
    return attach_radiographs(spark, root).filter(F.col("attached")).select(
        "patient_external_id", "object_key", "original_filename", "file_size_bytes",
        "ingested_at")


def page_radiographs(spark: SparkSession, root: str, limit: int = 50, offset: int = 0) -> DataFrame:
    rows = unnest_radiographs(spark, root).select("object_key", "patient_external_id",
                                                  "file_size_bytes")
    return page(rows, [F.asc("object_key")], limit, offset)


def classifiable_images(spark: SparkSession, root: str) -> DataFrame:
    """Radiographs of at least 1 KiB in display order, with their 1-based position."""
    c = F.col
    rows = unnest_radiographs(spark, root).filter(
        F.coalesce(c("file_size_bytes"), F.lit(0)) >= F.lit(I.MIN_CLASSIFIABLE_BYTES)).withColumn(
        "_group", I.display_group(c("object_key")))
    numbered = number_within(rows, [], ["_group", "object_key"], name="position")
    return numbered.select("object_key", "patient_external_id", "file_size_bytes",
                           "position").orderBy("position")


def image_fetch(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Stored bytes per requested key, found false when not stored.

    ``keys`` has an object_key column; by default every upload key scored
    in model_scores.
    """
    if keys is None:
        scores = read_table(spark, root, "model_scores")
        keys = scores.filter(~F.col("image_ref").startswith("xray_set/")).select(
            F.col("image_ref").alias("object_key"))
    wanted = keys.select("object_key").distinct()
    stored = stored_images(spark, root, wanted).select("object_key", "length", "content", F.lit(True).alias("_found"))
    return wanted.join(stored, "object_key", "left").select(
        "object_key", F.coalesce(F.col("_found"), F.lit(False)).alias("found"), "length",
        "content")


# ---------------------------------------------------------------- DuckDB SQL
INGEST_CTE = store_sql.IMAGE_INGEST_CTE


def _attached_cte():
    from wardline.plans.store import _batched_cte

    return f"""{_batched_cte()}, {INGEST_CTE},
attached AS (SELECT f.*, f.patient_external_id IN (SELECT external_id FROM store_p) AS attached
             FROM firsts f)"""


IMAGE_INGEST_SQL = f"WITH {INGEST_CTE} SELECT * FROM ing"
IMAGE_SYNC_SQL = f"WITH {INGEST_CTE} SELECT * FROM synced"
ATTACH_RADIOGRAPHS_SQL = f"""WITH {_attached_cte()}
SELECT object_key, patient_external_id, original_filename, file_size_bytes, ingested_at, attached
FROM attached"""

RADIOGRAPH_INGEST_RUN_SQL = f"""WITH {_attached_cte()}
SELECT (SELECT count(*) FROM ing) AS files_seen, (SELECT count(*) FROM adm) AS admitted,
       (SELECT count(*) FROM ing WHERE skip_reason IS NOT NULL) AS skipped,
       (SELECT map_from_entries(list((skip_reason, n)))
          FROM (SELECT skip_reason, count(*) AS n FROM ing WHERE skip_reason IS NOT NULL
                GROUP BY skip_reason)) AS skipped_by_reason,
       (SELECT count(*) FROM synced) AS stored_keys,
       (SELECT CAST(coalesce(sum(overwritten), 0) AS BIGINT) FROM synced) AS overwritten,
       (SELECT count(*) FILTER (WHERE attached) FROM attached) AS attached,
       (SELECT count(*) FILTER (WHERE NOT attached) FROM attached) AS orphans"""

UNNEST_RADIOGRAPHS_SQL = f"""WITH {_attached_cte()}
SELECT patient_external_id, object_key, original_filename, file_size_bytes, ingested_at
FROM attached WHERE attached"""

PAGE_RADIOGRAPHS_SQL = f"""WITH {_attached_cte()}
SELECT object_key, patient_external_id, file_size_bytes,
       (SELECT count(*) FROM attached WHERE attached) AS total
FROM attached WHERE attached ORDER BY object_key LIMIT 50"""

CLASSIFIABLE_IMAGES_SQL = f"""WITH {_attached_cte()}
SELECT object_key, patient_external_id, file_size_bytes,
       row_number() OVER (ORDER BY CASE WHEN starts_with(object_key, 'HOSP-PRES-') THEN 0
                                        WHEN starts_with(object_key, 'HOSP-DEMO-') THEN 1 ELSE 2 END,
                                   object_key) AS position
FROM attached WHERE attached AND coalesce(file_size_bytes, 0) >= 1024"""

IMAGE_FETCH_SQL = f"""WITH {INGEST_CTE},
latest AS (SELECT object_key, (list(path ORDER BY modification_time DESC, path DESC))[1] AS path,
                  max(modification_time) AS modification_time FROM adm GROUP BY object_key),
stored AS (SELECT l.object_key, u.length, u.content FROM latest l
           JOIN radiograph_uploads u USING (path, modification_time)),
wanted AS (SELECT DISTINCT image_ref AS object_key FROM model_scores
           WHERE NOT starts_with(image_ref, 'xray_set/'))
SELECT w.object_key, s.object_key IS NOT NULL AS found, s.length, s.content
FROM wanted w LEFT JOIN stored s USING (object_key)"""

"""Radiograph intake: admit uploads, store latest bytes by key, attach to patients.

The metadata steps never carry the image bytes: checks that need the bytes
(the PNG signature) run in the scan's projection, and the bytes are joined
back only for the store of latest versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDING = "landing/radiographs/"
# The 8-byte PNG file signature.
PNG_SIGNATURE = bytes([0x89, 0x50, 0x4E, 0x47, 0x0D, 0x0A, 0x1A, 0x0A])
PATIENT_PREFIX = r"^HOSP-\d{6}_"
SKIP_REASONS = ("not png", "no patient prefix", "bad signature")
MIN_CLASSIFIABLE_BYTES = 1024


def ingest(uploads: DataFrame, landing: str = LANDING) -> DataFrame:
    """One row per file version directly in the landing folder, admitted or skipped."""
    c = F.col
    filename = F.substring_index(c("path"), "/", -1)
    direct = uploads.filter(c("path") == F.concat(F.lit(landing), filename))
    signed = F.substring(c("content"), 1, len(PNG_SIGNATURE)) == F.lit(PNG_SIGNATURE)
    reason = (F.when(~F.lower(filename).endswith(".png"), F.lit("not png"))
              .when(~filename.rlike(PATIENT_PREFIX), F.lit("no patient prefix"))
              .when(~F.coalesce(signed, F.lit(False)), F.lit("bad signature")))
    rows = direct.select("path", "modification_time", "length", filename.alias("filename"),
                         reason.alias("skip_reason")).dropDuplicates(["path", "modification_time"])
    patient = F.when(c("skip_reason").isNull(), F.substring(c("filename"), 1, 11))
    return rows.select(
        "path", "modification_time", "filename", patient.alias("patient_external_id"),
        F.when(c("skip_reason").isNull(), F.concat(patient, F.lit("/"), c("filename")))
        .alias("object_key"),
        F.when(c("skip_reason").isNull(), c("length")).alias("file_size_bytes"), "skip_reason")


def admitted(ingested: DataFrame) -> DataFrame:
    return ingested.filter(F.col("skip_reason").isNull())


def version_order():
    return F.struct(F.col("modification_time"), F.col("path"))


def sync(ingested: DataFrame) -> DataFrame:
    """Per object key: versions, the latest one's size and time, first seen, overwritten."""
    c = F.col
    latest = F.max_by(F.struct(c("file_size_bytes"), c("modification_time"), c("path")),
                      version_order())
    keys = admitted(ingested).groupBy("object_key").agg(
        F.count(F.lit(1)).cast("int").alias("versions"), latest.alias("_l"),
        F.min("modification_time").alias("first_seen"))
    return keys.select("object_key", "versions", c("_l.file_size_bytes").alias("stored_length"),
                       c("_l.modification_time").alias("stored_modification_time"),
                       "first_seen", (c("versions") - 1).cast("int").alias("overwritten"),
                       c("_l.path").alias("stored_path"))


def stored_images(uploads: DataFrame, synced: DataFrame) -> DataFrame:
    """The image store: latest bytes per object key.

    A semi-join on (path, modification_time) of the latest versions picks
    the bytes, so each stored image crosses the network once.
    """
    latest = synced.select("object_key", F.col("stored_path").alias("path"),
                           F.col("stored_modification_time").alias("modification_time"))
    return uploads.join(latest, ["path", "modification_time"]).select(
        "object_key", "path", "modification_time", "length", "content")


def attach(ingested: DataFrame, patient_ids: DataFrame) -> DataFrame:
    """Per object key the first version's metadata, attached when the patient is stored.

    ``patient_ids`` holds distinct external_id values of the patient store.
    """
    c = F.col
    first = F.min_by(F.struct(c("patient_external_id"), c("filename"), c("file_size_bytes"),
                              c("modification_time")), version_order())
    keys = admitted(ingested).groupBy("object_key").agg(first.alias("_f")).select(
        "object_key", c("_f.patient_external_id").alias("patient_external_id"),
        c("_f.filename").alias("original_filename"),
        c("_f.file_size_bytes").alias("file_size_bytes"),
        c("_f.modification_time").alias("ingested_at"))
    known = patient_ids.select(c("external_id").alias("patient_external_id"),
                               F.lit(True).alias("_known"))
    return keys.join(known, "patient_external_id", "left").select(
        "object_key", "patient_external_id", "original_filename", "file_size_bytes",
        "ingested_at", F.coalesce(c("_known"), F.lit(False)).alias("attached"))


def intake_summary(ingested: DataFrame, synced: DataFrame, attached: DataFrame) -> DataFrame:
    """One row of intake counters; three global aggregates read as scalars."""
    c = F.col
    files = ingested.agg(
        F.count(F.lit(1)).alias("files_seen"),
        F.count_if(c("skip_reason").isNull()).alias("admitted"),
        *[F.count_if(c("skip_reason") == r).alias(f"_skip{i}") for i, r in enumerate(SKIP_REASONS)])
    keys = synced.agg(F.count(F.lit(1)).alias("stored_keys"),
                      F.coalesce(F.sum("overwritten"), F.lit(0)).cast("bigint").alias("overwritten"))
    links = attached.agg(F.count_if(c("attached")).alias("attached"),
                         F.count_if(~c("attached")).alias("orphans"))
    by_reason = F.map_filter(
        F.create_map(*[x for i, r in enumerate(SKIP_REASONS) for x in (F.lit(r), c(f"_skip{i}"))]),
        lambda k, v: v > 0)
    return files.select(
        "files_seen", "admitted", (c("files_seen") - c("admitted")).alias("skipped"),
        by_reason.alias("skipped_by_reason"),
        keys.select("stored_keys").scalar().alias("stored_keys"),
        keys.select("overwritten").scalar().alias("overwritten"),
        links.select("attached").scalar().alias("attached"),
        links.select("orphans").scalar().alias("orphans"))


def display_group(object_key):
    """Display priority: HOSP-PRES- keys, then HOSP-DEMO-, then the rest."""
    return (F.when(object_key.startswith("HOSP-PRES-"), F.lit(0))
            .when(object_key.startswith("HOSP-DEMO-"), F.lit(1)).otherwise(F.lit(2)))

"""Incoming patient and admission files: text rows by required column names.

Files are read as header CSV with every field as text; nothing is typed or
trimmed here, bad rows are kept for validation, and each row carries the
file it came from. Columns are chosen by name, so their order in the file is
free and extra columns are dropped; a missing required column is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.records import ADMISSION_FIELDS, PATIENT_FIELDS

REQUIRED = {"patients": PATIENT_FIELDS, "admissions": ADMISSION_FIELDS}
ID_COLUMN = {"patients": "external_id", "admissions": "patient_external_id"}


class MissingColumnsError(ValueError):
    """An incoming file lacks required columns."""


def require_columns(df: DataFrame, entity: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the entity's required columns by name (plus ``keep``) or fail."""
    present = set(df.columns)
    missing = [c for c in REQUIRED[entity] if c not in present]
    if missing:
        raise MissingColumnsError(f"{entity} input lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast("string") for c in REQUIRED[entity]],
                     *[c for c in keep if c in present])


def scan_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """All columns of header CSV files of one layout as text, with source_file and arrival time.

    ``path`` may be a file, a folder, a glob or a list of them. The file name comes from the
    scan's hidden metadata column, so it costs no extra pass.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").csv(path))
    return raw.select("*", F.col("_metadata.file_path").alias("source_file"),
                      F.col("_metadata.file_modification_time").alias("file_arrived_at"))


def read_intake_csv(spark: SparkSession, path: str | list[str], entity: str) -> DataFrame:
    """The entity's required columns of incoming files, or an error if one is missing."""
    return require_columns(scan_csv(spark, path), entity, ("source_file", "file_arrived_at"))


def scan_summary(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Rows and null ids per entity and source file, as scanned by required column names."""
    def per_file(df, entity):
        scanned = require_columns(df, entity, ("source_file",))
        return scanned.groupBy(F.lit(entity).alias("entity"), "source_file").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(ID_COLUMN[entity]).isNull()).alias("null_id_count"))

    return per_file(patients, "patients").unionByName(per_file(admissions, "admissions"))

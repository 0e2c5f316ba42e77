"""Record ETL operators: validate, deduplicate, orphan check, counters.

Each operator is lazy and action-free. Validation is one projection with a
single CASE; deduplication is a hash aggregate with map-side partial
aggregation, so a hot key is combined before the shuffle; the orphan check
is one left join against the batch's distinct valid patient ids, which AQE
may broadcast when small or split when skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import records as R

REASON = "rejection_reason"
ORPHAN_REASON = "orphan patient_external_id"


def tag_first_failure(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add rejection_reason: the first failing rule, null when all pass."""
    return df.select("*", R.first_failure(rules).alias(REASON))


def validate_patients(raw: DataFrame) -> DataFrame:
    """Every patient row with its first failed rule (null when valid)."""
    return tag_first_failure(raw, R.patient_rules())


def validate_admissions(raw: DataFrame) -> DataFrame:
    """Every admission row with its first failed rule (null when valid)."""
    return tag_first_failure(raw, R.admission_rules())


def valid_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNull()).select(
        *[c for c in tagged.columns if c != REASON])


def rejected_rows(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col(REASON).isNotNull())


def _keep_one(df: DataFrame, keys: list[str], rest: list[str]) -> DataFrame:
    """One row per key: the smallest remaining fields, nulls first.

    min over a struct is a declarative aggregate, so Spark combines it per
    map task before the shuffle and a key with many repeats costs one row
    per task in the exchange.
    """
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_kept"))
    return picked.select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest])


def dedup_patients(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One patient per external_id, name trimmed of spaces first.

    ``extra`` carries more columns (such as the batch) along in the key.
    """
    trimmed = valid.select(*extra, "external_id", R.space_trim(F.col("name")).alias("name"),
                           "birth_date", "gender", "blood_type")
    return _keep_one(trimmed, [*extra, "external_id"],
                     ["name", "birth_date", "gender", "blood_type"])


def dedup_admissions(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One admission per patient, admission date text and trimmed department."""
    trimmed = valid.select(*extra, "patient_external_id", "admission_date",
                           R.space_trim(F.col("department")).alias("department"), "discharge_date",
                           "diagnosis_code", "diagnosis_description", "status", "source_file")
    return _keep_one(trimmed, [*extra, "patient_external_id", "admission_date", "department"],
                     ["discharge_date", "diagnosis_code", "diagnosis_description", "status",
                      "source_file"])


def flag_orphans(admissions: DataFrame, patients: DataFrame,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Add is_orphan: the admission's patient is not a valid patient of its batch.

    ``patients`` must hold one row per (extra..., external_id), as
    dedup_patients yields, so the left join never multiplies rows.
    """
    known = patients.select(*extra, F.col("external_id").alias("patient_external_id"),
                            F.lit(True).alias("_known"))
    joined = admissions.join(known, [*extra, "patient_external_id"], "left")
    kept = [c for c in joined.columns if c != "_known"]
    return joined.select(*kept, F.col("_known").isNull().alias("is_orphan"))


def enrich_admissions(admissions: DataFrame) -> DataFrame:
    return admissions.withColumn("diagnosis_category",
                                 R.diagnosis_category(F.col("diagnosis_code")))


def enrich_patients(patients: DataFrame, as_of) -> DataFrame:
    return patients.withColumn("age", R.patient_age(F.col("birth_date"), as_of))


class RecordRun:
    """The lazily built frames of one record run over two raw tables.

    ``batch`` names extra key columns (such as the batch folder) so that many
    batches are processed in one pass, each judged on its own. ``keep`` may write
    a deduplicated frame, given with its name, and return it read back.
    """

    def __init__(self, raw_patients: DataFrame, raw_admissions: DataFrame,
                 batch: tuple[str, ...] = (), keep=lambda df, name: df):
        self.batch = batch
        self.patients_tagged = validate_patients(raw_patients)
        self.admissions_tagged = validate_admissions(raw_admissions)
        self.patients = keep(dedup_patients(valid_rows(self.patients_tagged), batch), "kept_patients")
        self.admissions_flagged = keep(flag_orphans(
            dedup_admissions(valid_rows(self.admissions_tagged), batch), self.patients, batch), "kept_admissions")

    @property
    def kept_admissions(self) -> DataFrame:
        return self.admissions_flagged.filter(~F.col("is_orphan")).drop("is_orphan")

    @property
    def orphans(self) -> DataFrame:
        return self.admissions_flagged.filter(F.col("is_orphan")).drop("is_orphan")

    def rejected_records(self) -> DataFrame:
        """Patient and admission rule failures plus orphans, with raw data maps."""
        def fields_map(names, overrides=None):
            overrides = overrides or {}
            pairs = []
            for name in names:
                pairs += [F.lit(name), overrides.get(name, F.col(name))]
            return F.create_map(*pairs)

        b = list(self.batch)
        patients = rejected_rows(self.patients_tagged).select(
            *b, F.lit("patients").alias("entity"), "source_file", REASON,
            fields_map(R.PATIENT_FIELDS).alias("raw_data"))
        admissions = rejected_rows(self.admissions_tagged).select(
            *b, F.lit("admissions").alias("entity"), "source_file", REASON,
            fields_map(R.ADMISSION_FIELDS).alias("raw_data"))
        orphan_fields = (*R.ADMISSION_FIELDS, "diagnosis_category")
        orphans = enrich_admissions(self.orphans).select(
            *b, F.lit("admissions").alias("entity"), "source_file",
            F.lit(ORPHAN_REASON).alias(REASON), fields_map(orphan_fields).alias("raw_data"))
        return patients.unionByName(admissions).unionByName(orphans)

    def counters(self) -> DataFrame:
        """Per batch one row of counts: rule rejects, valid rows, kept rows, orphans.

        Built as one aggregation over a union of narrow projections; without
        batch columns it is a global aggregate, which yields one row even on
        empty input, so every counter is zero-filled.
        """
        b = list(self.batch)

        def tagged(df, entity, is_rejected):
            return df.select(*b, F.lit(entity).alias("_e"),
                             F.when(is_rejected, "rejected").otherwise("valid").alias("_m"))

        parts = [
            tagged(self.patients_tagged, "p", F.col(REASON).isNotNull()),
            tagged(self.admissions_tagged, "a", F.col(REASON).isNotNull()),
            self.patients.select(*b, F.lit("p").alias("_e"), F.lit("kept").alias("_m")),
            self.admissions_flagged.select(
                *b, F.lit("a").alias("_e"),
                F.when(F.col("is_orphan"), "orphan").otherwise("kept").alias("_m")),
        ]
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)

        def n(entity, metric):
            return F.count_if((F.col("_e") == entity) & (F.col("_m") == metric)).alias(
                f"{'patients' if entity == 'p' else 'admissions'}_{metric}")

        aggs = [n("p", "rejected"), n("p", "valid"), n("p", "kept"),
                n("a", "rejected"), n("a", "valid"), n("a", "kept"), n("a", "orphan")]
        return union.groupBy(*b).agg(*aggs) if b else union.agg(*aggs)


def quality_rows(counters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per counter row: dimension, total, valid, rejected, rejection_rate."""
    def row(dim, valid, rejected):
        total = valid + rejected
        return F.struct(F.lit(dim).alias("dimension"), total.cast("int").alias("total"),
                        valid.cast("int").alias("valid"), rejected.cast("int").alias("rejected"),
                        F.coalesce(F.try_divide(rejected.cast("double"), total.cast("double")),
                                   F.lit(0.0)).alias("rejection_rate"))

    c = F.col
    rows = F.array(
        row("patients", c("patients_kept"), c("patients_rejected")),
        row("admissions", c("admissions_kept"), c("admissions_rejected") + c("admissions_orphan")))
    return counters.select(*keep, F.inline(rows))


def run_stats_row(counters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """records_processed, records_rejected, images_processed per counter row."""
    c = F.col
    return counters.select(
        *keep,
        (c("patients_kept") + c("admissions_kept")).cast("int").alias("records_processed"),
        (c("patients_rejected") + c("admissions_rejected") + c("admissions_orphan"))
        .cast("int").alias("records_rejected"),
        F.lit(0).alias("images_processed"))


def funnel_rows(counters: DataFrame) -> DataFrame:
    """entity, outcome, rows for raw, rejected, duplicate, orphan and kept."""
    c = F.col

    def row(entity, outcome, value):
        return F.struct(F.lit(entity).alias("entity"), F.lit(outcome).alias("outcome"),
                        value.cast("bigint").alias("rows"))

    p_dup = c("patients_valid") - c("patients_kept")
    a_dup = c("admissions_valid") - c("admissions_kept") - c("admissions_orphan")
    rows = F.array(
        row("patients", "raw", c("patients_rejected") + c("patients_valid")),
        row("patients", "rejected", c("patients_rejected")),
        row("patients", "duplicate", p_dup),
        row("patients", "orphan", F.lit(0)),
        row("patients", "kept", c("patients_kept")),
        row("admissions", "raw", c("admissions_rejected") + c("admissions_valid")),
        row("admissions", "rejected", c("admissions_rejected")),
        row("admissions", "duplicate", a_dup),
        row("admissions", "orphan", c("admissions_orphan")),
        row("admissions", "kept", c("admissions_kept")),
    )
    return counters.select(F.inline(rows))


def count_by(df: DataFrame, key: Column, name: str, descending: bool = True) -> DataFrame:
    """Rows per key value, ordered by count (descending) or by key (ascending)."""
    counted = df.groupBy(key.alias(name)).count()
    if descending:
        return counted.orderBy(F.desc("count"), F.asc_nulls_first(name))
    return counted.orderBy(F.asc_nulls_first(name))

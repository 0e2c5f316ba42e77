"""Triage jobs: intake checks, effective age, rule score, ids and registration.

Everything is a column expression over one request row except the per-day
ids, which use the balanced numbering of ``operators.numbering``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import triage as T
from wardline.functions.timewindow import utc_day
from wardline.operators.numbering import number_within
from wardline.operators.store import ADMISSIONS_TYPE, RADIOGRAPHS_TYPE

MAX_DAILY_COUNTER = 9999
TRIAGE_SOURCE = "manual_triage"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; redeliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


def validate_intake(requests: DataFrame, as_of: dt.date) -> DataFrame:
    """Add rejection_reason (first failed rule) and valid."""
    reason = T.first_failed(T.intake_rules(F.lit(as_of)))
    return requests.select("*", reason.alias("rejection_reason"), reason.isNull().alias("valid"))


def with_age(valid: DataFrame) -> DataFrame:
    return valid.withColumn("eff_age", T.effective_age(utc_day(F.col("received_at"))))


def score(valid: DataFrame) -> DataFrame:
    """Add level, score, reasons and rules_version; needs eff_age."""
    c = F.col
    scored = valid.select("*", T.hits(T.grave_rules()).alias("_grave"),
                          T.hits(T.medio_rules(c("eff_age"))).alias("_medio"))
    level = (F.when(F.size("_grave") > 0, F.lit("grave"))
             .when(F.size("_medio") > 0, F.lit("medio")).otherwise(F.lit("leve")))
    reasons = (F.when(F.size("_grave") > 0, c("_grave"))
               .when(F.size("_medio") > 0, c("_medio"))
               .otherwise(F.array().cast("array<string>")))
    kept = [x for x in scored.columns if x not in ("_grave", "_medio")]
    return scored.select(*kept, level.alias("level"), reasons.alias("reasons"),
                         F.size(reasons).cast("int").alias("score"),
                         F.lit(T.RULES_VERSION).alias("rules_version"))


def rule_hits(scored: DataFrame) -> DataFrame:
    """Hits per catalogue rule, zero-filled: one global aggregate, then one row per rule."""
    catalogue = T.catalogue()
    counts = scored.agg(*[F.count_if(F.array_contains("reasons", rule_id)).alias(rule_id)
                          for rule_id, _ in catalogue])
    rows = F.array(*[F.struct(F.lit(rule_id).alias("rule_id"), F.lit(tier).alias("tier"),
                              F.col(f"`{rule_id}`").cast("bigint").alias("hits"))
                     for rule_id, tier in catalogue])
    return counts.select(F.inline(rows)).withColumn("rules_version", F.lit(T.RULES_VERSION))


def assign_ids(valid: DataFrame, existing_max: DataFrame | None = None) -> DataFrame:
    """Add triage_id TRIAGE-YYYYMMDD-NNNN and refused, counting up per UTC day.

    ``existing_max`` holds (day, max_counter) of ids already stored; a day
    without a row starts at 0. Numbers above 9999 are refused, never
    truncated.
    """
    c = F.col
    dated = valid.withColumn("_day", utc_day(c("received_at")))
    numbered = number_within(dated, ["_day"], ["received_at", "request_id"], name="_n")
    if existing_max is not None:
        base = existing_max.select(c("day").alias("_day"), c("max_counter").alias("_base"))
        numbered = numbered.join(base, "_day", "left")
    else:
        numbered = numbered.withColumn("_base", F.lit(0))
    counter = F.coalesce(c("_base"), F.lit(0)) + c("_n")
    refused = counter > F.lit(MAX_DAILY_COUNTER)
    triage_id = F.when(~refused, F.format_string(
        "TRIAGE-%s-%04d", F.date_format(c("_day"), "yyyyMMdd"), counter))
    kept = [x for x in numbered.columns if x not in ("_day", "_n", "_base")]
    return numbered.select(*kept, triage_id.alias("triage_id"), refused.alias("refused"))


def highest_counters(patients: DataFrame) -> DataFrame:
    """day and max_counter: the highest number among the stored triage ids of each day."""
    parts = F.split("external_id", "-")
    return patients.groupBy(F.to_date(parts[1], "yyyyMMdd").alias("day")).agg(
        F.max(parts[2].cast("int")).alias("max_counter"))


def register(requests: DataFrame, as_of: dt.date, existing_max: DataFrame | None = None,
             stored_ids: DataFrame | None = None) -> DataFrame:
    """One row per request: rejected, refused, conflict or registered.

    Registration only inserts: an id already among ``stored_ids`` (column
    external_id) is a conflict and changes nothing.
    """
    c = F.col
    checked = validate_intake(distinct_requests(requests), as_of)
    rejected = checked.filter(~c("valid")).select(
        "request_id", F.lit("rejected").alias("status"), F.lit(None).cast("string").alias("external_id"),
        F.lit(None).cast("string").alias("level"), F.lit(None).cast("int").alias("score"),
        F.lit(None).cast("array<string>").alias("reasons"),
        F.lit(None).cast("timestamp").alias("triaged_at"), "rejection_reason", "name",
        "gender", "birth_date", "blood_type", "vital_signs", "symptoms", "risk_factors",
        F.lit(None).cast("int").alias("eff_age"))
    scored = assign_ids(score(with_age(checked.filter(c("valid")))), existing_max)
    if stored_ids is not None:
        known = stored_ids.select(c("external_id").alias("triage_id"), F.lit(True).alias("_stored"))
        scored = scored.join(known, "triage_id", "left")
    else:
        scored = scored.withColumn("_stored", F.lit(False))
    status = (F.when(c("refused"), F.lit("refused"))
              .when(F.coalesce(c("_stored"), F.lit(False)), F.lit("conflict"))
              .otherwise(F.lit("registered")))
    accepted = scored.select(
        "request_id", status.alias("status"), c("triage_id").alias("external_id"), "level",
        "score", "reasons", c("received_at").alias("triaged_at"),
        F.when(c("refused"), F.lit("daily id counter exhausted"))
        .when(F.coalesce(c("_stored"), F.lit(False)), F.lit("external_id already stored"))
        .alias("rejection_reason"), "name", "gender", "birth_date", "blood_type",
        "vital_signs", "symptoms", "risk_factors", "eff_age")
    return accepted.unionByName(rejected)


def registered_patients(register_rows: DataFrame) -> DataFrame:
    """New patient documents for registered requests: empty arrays, a triage struct and the request's id."""
    c = F.col
    rows = register_rows.filter(c("status") == "registered")
    triage = F.struct(
        c("level"), c("score"), c("reasons"), c("vital_signs"),
        F.coalesce(c("symptoms"), F.array().cast("array<string>")).alias("symptoms"),
        F.coalesce(c("risk_factors"), F.array().cast("array<string>")).alias("risk_factors"),
        c("triaged_at"), F.lit(TRIAGE_SOURCE).alias("source"),
        F.lit(T.RULES_VERSION).alias("rules_version"))
    return rows.select(
        "request_id", "external_id", "name", "birth_date", "gender", "blood_type", c("eff_age").alias("age"),
        F.array().cast(ADMISSIONS_TYPE).alias("admissions"), F.array().cast(RADIOGRAPHS_TYPE).alias("radiographs"),
        triage.alias("triage"), c("triaged_at").alias("created_at"),
        c("triaged_at").alias("updated_at"))


def level_counts(register_rows: DataFrame, day: dt.date | None = None) -> DataFrame:
    """grave, medio, leve and their sum over registered rows, zero-filled."""
    c = F.col
    rows = register_rows.filter(c("status") == "registered")
    if day is not None:
        rows = rows.filter(utc_day(c("triaged_at")) == F.lit(day))
    counts = rows.agg(*[F.count_if(c("level") == lvl).alias(lvl) for lvl in ("grave", "medio", "leve")])
    return counts.withColumn("in_day_total", c("grave") + c("medio") + c("leve"))

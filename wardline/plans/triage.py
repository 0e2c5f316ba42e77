"""Triage jobs over the intake request table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import triage as ops
from wardline.session import fresh_dir
from wardline.sources.buckets import Store
from wardline.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "triage_requests")


def validate_triage_intake(spark: SparkSession, root: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    checked = ops.validate_intake(ops.distinct_requests(requests(spark, root)), as_of)
    return checked.select("request_id", "valid", "rejection_reason")


def _valid(spark, root, as_of):
    checked = ops.validate_intake(ops.distinct_requests(requests(spark, root)), as_of)
    return checked.filter(F.col("valid"))


def triage_age(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.with_age(_valid(spark, root, as_of)).select(
        "request_id", F.col("eff_age").alias("age"))


def triage_score(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.score(ops.with_age(_valid(spark, root, as_of))).select(
        "request_id", "level", "score", "reasons", "rules_version")


def triage_rule_hits(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.rule_hits(ops.score(ops.with_age(_valid(spark, root, as_of))))


def assign_triage_ids(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.assign_ids(_valid(spark, root, as_of)).select("request_id", "triage_id", "refused")


def register_rows(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.register(requests(spark, root), as_of)


def register_into(store, incoming: DataFrame, as_of: dt.date = DEFAULT_AS_OF, run_id: str = "triage") -> DataFrame:
    """Register the requests that the store does not know yet; stored patients are never changed.

    The ids of a day go on from its highest stored one. New patient documents are added to
    ``triage_patients``; rejected, refused and conflicting requests are appended to
    ``triage_quarantine`` with their reason. Returns one row per new request with its outcome.
    """
    stored = store.current("triage_patients")
    highest = None
    if stored is not None:
        incoming = incoming.join(stored.select("request_id"), "request_id", "left_anti")
        highest = ops.highest_counters(stored)
    staged = store.commit("triage_register", ops.register(incoming, as_of, highest, stored), run_id)
    patients = ops.registered_patients(staged)
    buckets = store.touched(patients, "external_id")
    if stored is not None:
        patients = store.current("triage_patients", buckets).unionByName(patients)
    store.commit_changes(run_id, {"triage_patients": (patients, ("external_id",))}, buckets)
    store.append("triage_quarantine", staged.filter(F.col("status") != "registered")
                 .select("request_id", "status", "rejection_reason", "name", "gender", "birth_date",
                         F.lit(run_id).alias("run_id")))
    return staged


def triage_register(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Register every request into a fresh store; one row per request with its outcome."""
    staged = register_into(Store(spark, fresh_dir(spark, "store")), requests(spark, root), as_of)
    return staged.select("request_id", "status", "external_id", "level", "score", "reasons",
                         "triaged_at", "rejection_reason")


def register_triage_in_rounds(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The patient documents of one store after three rounds: odd request ids, even ones, then all again."""
    store, every, rounds = Store(spark, fresh_dir(spark, "store")), requests(spark, root), []
    for number, part in enumerate((F.col("request_id") % 2 != 0, F.col("request_id") % 2 == 0, F.lit(True)), 1):
        outcome = register_into(store, every.filter(part), as_of, f"round-{number}")
        rounds.append(outcome.filter(F.col("status") == "registered").select("request_id", F.lit(number).alias("round")))
    documents = store.current("triage_patients").join(rounds[0].unionByName(rounds[1]).unionByName(rounds[2]), "request_id")
    return documents.select(
        "external_id", "request_id", "round", "name", "gender", "birth_date", "age", "blood_type",
        *(F.col(f"triage.{c}").alias(c) for c in ("vital_signs", "symptoms", "risk_factors", "level", "score", "reasons", "triaged_at")),
        "admissions", "radiographs")


def triage_level_counts(spark: SparkSession, root: str, day: dt.date | None = None,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return ops.level_counts(register_rows(spark, root, as_of), day)


# ---------------------------------------------------------------- DuckDB SQL
_WS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_ISO = ("CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END")
_VITALS_BAD = " OR ".join(
    [f"vital_signs.{f} IS NULL OR vital_signs.{f} NOT BETWEEN {lo} AND {hi}"
     for f, (lo, hi) in {"temperature_celsius": (30.0, 45.0), "oxygen_saturation": (0, 100),
                         "respiratory_rate": (0, 100), "heart_rate": (0, 300),
                         "systolic_bp": (0, 300)}.items()])
INTAKE_REASON_SQL = f"""CASE
  WHEN name IS NULL OR regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') = '' THEN 'missing name'
  WHEN gender IS NULL OR gender NOT IN ('M', 'F', 'Other') THEN 'invalid gender'
  WHEN birth_date IS NOT NULL AND ({_ISO} IS NULL OR {_ISO} > DATE '2026-01-01')
    THEN 'invalid birth_date'
  WHEN age IS NOT NULL AND (age < 0 OR age > 130) THEN 'invalid age'
  WHEN vital_signs IS NULL OR {_VITALS_BAD} THEN 'invalid vital_signs'
  WHEN age IS NULL AND birth_date IS NULL THEN 'missing age'
END"""

_DISTINCT = "(SELECT * FROM triage_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)"

VALIDATE_TRIAGE_INTAKE_SQL = f"""
SELECT request_id, ({INTAKE_REASON_SQL}) IS NULL AS valid, {INTAKE_REASON_SQL} AS rejection_reason
FROM {_DISTINCT}"""

_VALID_AGED = f"""valid AS (
  SELECT *, CAST(coalesce(age, year(d) - year(b)
      - CASE WHEN month(d) < month(b) OR (month(d) = month(b) AND day(d) < day(b)) THEN 1 ELSE 0 END)
      AS INTEGER) AS eff_age
  FROM (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS d, {_ISO} AS b
        FROM {_DISTINCT} WHERE ({INTAKE_REASON_SQL}) IS NULL))"""

TRIAGE_AGE_SQL = f"WITH {_VALID_AGED} SELECT request_id, eff_age AS age FROM valid"


def _sym(s):
    return f"coalesce(list_contains(symptoms, '{s}'), false)"


_GRAVE = [("spo2_lt_92", "vital_signs.oxygen_saturation < 92"),
          ("sbp_lt_90", "vital_signs.systolic_bp < 90"),
          ("fr_gt_30", "vital_signs.respiratory_rate > 30"),
          ("fc_gt_130", "vital_signs.heart_rate > 130"),
          ("alteracion_conciencia", _sym("alteracion_conciencia")),
          ("dolor_toracico_fuerte", _sym("dolor_toracico_fuerte"))]
_MEDIO = [("spo2_92_94", "vital_signs.oxygen_saturation BETWEEN 92 AND 94"),
          ("temp_ge_39", "vital_signs.temperature_celsius >= 39"),
          ("fr_22_30", "vital_signs.respiratory_rate BETWEEN 22 AND 30"),
          ("fc_110_130", "vital_signs.heart_rate BETWEEN 110 AND 130"),
          ("anciano_riesgo_respiratorio",
           f"eff_age >= 70 AND (vital_signs.temperature_celsius >= 38 OR {_sym('tos')} "
           f"OR {_sym('disnea')} OR {_sym('fiebre')})")]


def _hits(rules):
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{rid}' END" for rid, cond in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_SCORED = f"""{_VALID_AGED},
hits AS (SELECT *, {_hits(_GRAVE)} AS g, {_hits(_MEDIO)} AS m FROM valid),
scored AS (SELECT *, CASE WHEN len(g) > 0 THEN 'grave' WHEN len(m) > 0 THEN 'medio' ELSE 'leve' END AS level,
  CASE WHEN len(g) > 0 THEN g WHEN len(m) > 0 THEN m ELSE []::VARCHAR[] END AS reasons FROM hits)"""

TRIAGE_SCORE_SQL = f"""WITH {_SCORED}
SELECT request_id, level, CAST(len(reasons) AS INTEGER) AS score, reasons, '1.0' AS rules_version
FROM scored"""

TRIAGE_RULE_HITS_SQL = f"""WITH {_SCORED}
SELECT r.rule_id, r.tier, count(s.request_id) AS hits, '1.0' AS rules_version
FROM (VALUES {", ".join(f"('{rid}', 'grave', {i})" for i, (rid, _) in enumerate(_GRAVE))},
             {", ".join(f"('{rid}', 'medio', {i + 6})" for i, (rid, _) in enumerate(_MEDIO))})
     AS r(rule_id, tier, pos)
LEFT JOIN scored s ON list_contains(s.reasons, r.rule_id)
GROUP BY r.rule_id, r.tier"""

_IDS = f"""{_SCORED},
numbered AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY received_at, request_id) AS n
             FROM scored)"""

ASSIGN_TRIAGE_IDS_SQL = f"""WITH {_IDS}
SELECT request_id,
  CASE WHEN n <= 9999 THEN 'TRIAGE-' || strftime(d, '%Y%m%d') || '-' || lpad(CAST(n AS VARCHAR), 4, '0') END
    AS triage_id,
  n > 9999 AS refused
FROM numbered"""

TRIAGE_REGISTER_SQL = f"""WITH {_IDS}
SELECT request_id, CASE WHEN n > 9999 THEN 'refused' ELSE 'registered' END AS status,
  CASE WHEN n <= 9999 THEN 'TRIAGE-' || strftime(d, '%Y%m%d') || '-' || lpad(CAST(n AS VARCHAR), 4, '0') END
    AS external_id,
  level, CAST(len(reasons) AS INTEGER) AS score, reasons, received_at AS triaged_at,
  CASE WHEN n > 9999 THEN 'daily id counter exhausted' END AS rejection_reason
FROM numbered
UNION ALL
SELECT request_id, 'rejected', NULL, NULL, NULL, NULL, NULL, {INTAKE_REASON_SQL}
FROM {_DISTINCT} WHERE ({INTAKE_REASON_SQL}) IS NOT NULL"""

TRIAGE_LEVEL_COUNTS_SQL = f"""WITH {_IDS}
SELECT count(*) FILTER (WHERE level = 'grave' AND n <= 9999) AS grave,
       count(*) FILTER (WHERE level = 'medio' AND n <= 9999) AS medio,
       count(*) FILTER (WHERE level = 'leve' AND n <= 9999) AS leve,
       count(*) FILTER (WHERE n <= 9999) AS in_day_total
FROM numbered"""

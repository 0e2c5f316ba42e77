"""Triage intake checks and the rule table, as column expressions.

Rules version 1.0. The thresholds are illustrative, not clinically
validated; they are arguments of the rule table, not hidden constants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES_VERSION = "1.0"

# Inclusive ranges accepted for each vital sign.
VITAL_RANGES = {
    "temperature_celsius": (30.0, 45.0),
    "oxygen_saturation": (0, 100),
    "respiratory_rate": (0, 100),
    "heart_rate": (0, 300),
    "systolic_bp": (0, 300),
}
AGE_RANGE = (0, 130)
GENDERS = ("M", "F", "Other")
# Symptom ids that make a case grave on their own, in catalogue order.
SEVERE_SYMPTOMS = ("alteracion_conciencia", "dolor_toracico_fuerte")
# Respiratory symptoms that, with old age, make a case medio.
RESPIRATORY_SYMPTOMS = ("tos", "disnea", "fiebre")
ELDERLY_AGE = 70
ELDERLY_FEVER = 38.0

# White space removed around names: Python's str.isspace characters.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def vital(name: str) -> Column:
    return F.col("vital_signs").getField(name)


def has_symptom(symptom: str) -> Column:
    """Exact match in the symptom list; a null list is empty."""
    return F.coalesce(F.array_contains(F.col("symptoms"), F.lit(symptom)), F.lit(False))


def name_blank(name: Column) -> Column:
    stripped = F.regexp_replace(name, f"^{_WS}+|{_WS}+$", "")
    return name.isNull() | (stripped == F.lit(""))


def iso_date(text: Column) -> Column:
    """A real calendar date written exactly YYYY-MM-DD, else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def intake_rules(as_of: Column) -> list[tuple[str, Column]]:
    """Intake rules in order, each as a failure condition."""
    c = F.col
    birth = iso_date(c("birth_date"))
    vitals_bad = c("vital_signs").isNull()
    for field, (lo, hi) in VITAL_RANGES.items():
        v = vital(field)
        vitals_bad = vitals_bad | v.isNull() | (v < F.lit(lo)) | (v > F.lit(hi))
    return [
        ("missing name", name_blank(c("name"))),
        ("invalid gender", ~F.coalesce(c("gender").isin(*GENDERS), F.lit(False))),
        ("invalid birth_date", c("birth_date").isNotNull() & (birth.isNull() | (birth > as_of))),
        ("invalid age", c("age").isNotNull()
         & ((c("age") < F.lit(AGE_RANGE[0])) | (c("age") > F.lit(AGE_RANGE[1])))),
        ("invalid vital_signs", vitals_bad),
        ("missing age", c("age").isNull() & c("birth_date").isNull()),
    ]


def first_failed(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for name, fails in rules:
        out = F.when(fails, F.lit(name)) if out is None else out.when(fails, F.lit(name))
    return out


def effective_age(on_day: Column) -> Column:
    """Given age, else whole years from birth date to ``on_day``."""
    c = F.col
    birth = iso_date(c("birth_date"))
    before_birthday = ((F.month(on_day) < F.month(birth))
                       | ((F.month(on_day) == F.month(birth))
                          & (F.dayofmonth(on_day) < F.dayofmonth(birth))))
    years = F.year(on_day) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    return F.coalesce(c("age"), years).cast("int")


def grave_rules() -> list[tuple[str, Column]]:
    return [
        ("spo2_lt_92", vital("oxygen_saturation") < 92),
        ("sbp_lt_90", vital("systolic_bp") < 90),
        ("fr_gt_30", vital("respiratory_rate") > 30),
        ("fc_gt_130", vital("heart_rate") > 130),
        *[(s, has_symptom(s)) for s in SEVERE_SYMPTOMS],
    ]


def medio_rules(age: Column) -> list[tuple[str, Column]]:
    respiratory = F.lit(False)
    for s in RESPIRATORY_SYMPTOMS:
        respiratory = respiratory | has_symptom(s)
    return [
        ("spo2_92_94", vital("oxygen_saturation").between(92, 94)),
        ("temp_ge_39", vital("temperature_celsius") >= 39.0),
        ("fr_22_30", vital("respiratory_rate").between(22, 30)),
        ("fc_110_130", vital("heart_rate").between(110, 130)),
        ("anciano_riesgo_respiratorio",
         (age >= ELDERLY_AGE) & ((vital("temperature_celsius") >= ELDERLY_FEVER) | respiratory)),
    ]


def hits(rules: list[tuple[str, Column]]) -> Column:
    """Ids of the rules that hold, in rule order."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule_id))
                                     for rule_id, cond in rules]))


def catalogue() -> list[tuple[str, str]]:
    """(rule_id, tier) for every rule, grave first, in output order."""
    return ([(rule_id, "grave") for rule_id, _ in grave_rules()]
            + [(rule_id, "medio") for rule_id, _ in medio_rules(F.lit(0))])

"""Column rules for incoming patient and admission rows.

All rules are built-in column expressions, so they compile into the scan's
whole-stage code. Regular expressions use Java semantics: ``$`` also matches
before one final line terminator, so an id or date followed by a single line
break still passes, as the file format has always allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a patient id: HOSP- and exactly six ASCII digits.
PATIENT_ID_PATTERN = r"^HOSP-\d{6}$"
# Shape of a business date: four, two and two digits (shape only).
DATE_SHAPE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Accepted genders, exact and case-sensitive.
GENDERS = ("M", "F", "Other")
# Accepted blood types, exact.
BLOOD_TYPES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")
# Accepted admission statuses, exact.
ADMISSION_STATUSES = ("admitted", "discharged", "transferred")
# Diagnosis category of an ICD-10 code's first three characters; other codes are "Other".
CATEGORY_OF_CODE = {"U07": "COVID-19", **{f"J{n}": "Pneumonia" for n in range(12, 19)}}

PATIENT_FIELDS = ("external_id", "name", "birth_date", "gender", "blood_type")
ADMISSION_FIELDS = ("patient_external_id", "admission_date", "discharge_date", "department",
                    "diagnosis_code", "diagnosis_description", "status")


def holds(predicate: Column) -> Column:
    """A rule passes only when its predicate is true; null fails."""
    return F.coalesce(predicate, F.lit(False))


def space_trim(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col)


def is_patient_id(col: Column) -> Column:
    return holds(col.rlike(PATIENT_ID_PATTERN))


def is_date_shaped(col: Column) -> Column:
    return holds(col.rlike(DATE_SHAPE_PATTERN))


def is_filled(col: Column) -> Column:
    """Not null and not empty after trimming spaces."""
    return holds(space_trim(col) != F.lit(""))


def is_one_of(col: Column, values) -> Column:
    return holds(col.isin(*values))


def patient_rules() -> list[tuple[str, Column]]:
    """Patient rules in order; the first failing one is the rejection reason."""
    return [
        ("invalid external_id", is_patient_id(F.col("external_id"))),
        ("missing name", is_filled(F.col("name"))),
        ("invalid birth_date", is_date_shaped(F.col("birth_date"))),
        ("invalid gender", is_one_of(F.col("gender"), GENDERS)),
        ("invalid blood_type", is_one_of(F.col("blood_type"), BLOOD_TYPES)),
    ]


def admission_rules() -> list[tuple[str, Column]]:
    """Admission rules in order; discharge date and diagnosis are not checked."""
    return [
        ("invalid patient_external_id", is_patient_id(F.col("patient_external_id"))),
        ("invalid admission_date", is_date_shaped(F.col("admission_date"))),
        ("missing department", is_filled(F.col("department"))),
        ("invalid status", is_one_of(F.col("status"), ADMISSION_STATUSES)),
    ]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """One CASE expression naming the first rule that fails, or null."""
    reason = None
    for name, passes in rules:
        reason = (F.when(~passes, F.lit(name)) if reason is None
                  else reason.when(~passes, F.lit(name)))
    return reason


def lenient_date(col: Column) -> Column:
    """Text to date as a cast does it, null for impossible dates such as 2025-02-30.

    The cast ignores surrounding white space, so a date with a final line
    break converts; it never raises.
    """
    return col.try_cast("date")


def patient_age(birth_date: Column, as_of: Column) -> Column:
    """Whole years as months between dates over 12, rounded down; null stays null.

    A month counts whole when both dates share the day of month or both are
    month ends; otherwise the part month is days over 31. Future births give
    a negative age.
    """
    birth = lenient_date(birth_date)
    return F.floor(F.months_between(as_of, birth) / F.lit(12)).cast("int")


def diagnosis_category(code: Column) -> Column:
    """Unknown for null, COVID-19 for U07*, Pneumonia for J12*-J18*, else Other.

    Case-sensitive and on the untrimmed text.
    """
    known = F.create_map(*[F.lit(x) for pair in CATEGORY_OF_CODE.items() for x in pair])
    other = F.when(code.isNull(), "Unknown").otherwise("Other")
    return F.coalesce(F.try_element_at(known, F.substring(code, 1, 3)), other)


def admission_month(admission_date: Column) -> Column:
    """yyyy-MM of the admission date; null when the date is impossible."""
    return F.date_format(lenient_date(admission_date), "yyyy-MM")

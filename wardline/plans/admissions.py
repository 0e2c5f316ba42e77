"""Views over stored admissions in time: length of stay, readmissions and the daily census; and radiograph intake by day.

Every view first reduces admissions to calendar days, so a department's or a patient's share of the work is
bounded by the number of days however many admissions it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.records import lenient_date
from wardline.functions.timewindow import utc_day
from wardline.plans.radiographs import IMAGE_INGEST_SQL, ingested
from wardline.plans.store import REPLACE_ADMISSIONS_SQL, UPSERT_PATIENTS_SQL, batched

DEFAULT_AS_OF = dt.date(2025, 12, 31)
READMISSION_DAYS = 30


def readable_date(text: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, one final line break aside; null otherwise."""
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\n?\z"), lenient_date(F.substring(text, 1, 10)))


def dated(admissions: DataFrame) -> DataFrame:
    """Patient, department, first and last day of each admission, and whether it is open, unreadable, reversed or a stay."""
    c = F.col
    rows = admissions.select(
        c("patient_external_id").alias("patient"), "department", readable_date(c("admission_date")).alias("first"),
        readable_date(c("discharge_date")).alias("last"), c("discharge_date").isNull().alias("open"))
    kind = (F.when(c("open"), "open").when(c("first").isNull() | c("last").isNull(), "unreadable")
            .when(c("last") < c("first"), "reversed").otherwise("stay"))
    return rows.select("patient", "department", "first", "last", kind.alias("kind"))


def length_of_stay(admissions: DataFrame) -> DataFrame:
    """Admissions of each department by kind, and total, mean, median and longest stay in days."""
    c = F.col
    # One row a length; the exact median comes from the counts.
    lengths = dated(admissions).groupBy("department", "kind", F.when(
        c("kind") == "stay", F.date_diff("last", "first")).alias("days")).agg(F.count("*").alias("n"))

    def number(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(c("kind") == kind, c("n"))), F.lit(0))

    total = F.sum(c("days") * c("n"))
    return lengths.groupBy("department").agg(
        F.sum("n").alias("admissions"), number("open").alias("open"), number("unreadable").alias("unreadable"),
        number("reversed").alias("reversed"), number("stay").alias("stays"), total.alias("total_days"),
        F.try_divide(total, F.sum(F.when(c("kind") == "stay", c("n")))).alias("mean_days"),
        F.percentile("days", 0.5, c("n")).alias("median_days"), F.max("days").alias("max_days"))


def readmissions(admissions: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Patients discharged from each department, and those admitted again anywhere within the given days."""
    c = F.col
    rows = dated(admissions)
    # At most one entry a calendar day, whatever the number of the patient's admissions.
    days = rows.filter(c("first").isNotNull()).groupBy("patient").agg(F.collect_set("first").alias("days"))
    stays = rows.filter(c("kind") == "stay").select("patient", "department", "first", "last").distinct()
    again = F.exists("days", lambda day: (day > c("first")) & (day >= c("last")) & (day <= F.date_add("last", within_days)))
    patients = stays.join(days, "patient").groupBy("department", "patient").agg(F.bool_or(again).alias("again"))
    return patients.groupBy("department").agg(
        F.count("*").alias("discharged_patients"), F.count_if("again").alias("readmitted_patients")).withColumn(
        "rate", c("readmitted_patients") / c("discharged_patients"))


def census(admissions: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Patients, arrivals and discharges of each department and day up to ``as_of`` on which a patient lay there."""
    c, end = F.col, F.lit(as_of)
    lying = dated(admissions).filter(c("kind").isin("stay", "open") & (c("first") <= end))
    # Overlapping admissions of a patient become one period, so that each patient counts once a day.
    starts = lying.groupBy("patient", "department", "first").agg(F.max(F.least(F.coalesce("last", end), end)).alias("last"))
    by_start = Window.partitionBy("patient", "department").orderBy("first")
    before = F.max("last").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    periods = (starts.withColumn("opens", (before.isNull() | (c("first") > before)).cast("int"))
               .withColumn("period", F.sum("opens").over(by_start))
               .groupBy("patient", "department", "period").agg(F.min("first").alias("first"), F.max("last").alias("last")))

    def changes(rows: DataFrame, day: Column, patients: int, arrivals: int, discharges: int) -> DataFrame:
        return rows.select("department", day.alias("day"), *(F.lit(n).alias(name) for name, n in (
            ("patients", patients), ("arrivals", arrivals), ("discharges", discharges))))

    steps = (changes(periods, c("first"), 1, 0, 0).unionAll(changes(periods, F.date_add("last", 1), -1, 0, 0))
             .unionAll(changes(lying, c("first"), 0, 1, 0))
             .unionAll(changes(lying.filter(c("last") <= end), c("last"), 0, 0, 1))
             .groupBy("department", "day").agg(*(F.sum(n).alias(n) for n in ("patients", "arrivals", "discharges"))))
    by_day = Window.partitionBy("department").orderBy("day")
    # The number of patients holds from one change to the day before the next.
    held = steps.select("department", "day", F.sum("patients").over(by_day).alias("patients"), "arrivals", "discharges",
                        F.lead("day").over(by_day).alias("next")).filter(c("patients") > 0)
    each = held.select("*", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("on"))
    return each.select("department", c("on").alias("day"), "patients", *(
        F.when(c("on") == c("day"), c(n)).otherwise(0).alias(n) for n in ("arrivals", "discharges")))


def length_of_stay_by_department(spark: SparkSession, root: str) -> DataFrame:
    return length_of_stay(batched(spark, root).stored_admissions())


def readmissions_within_30_days(spark: SparkSession, root: str) -> DataFrame:
    return readmissions(batched(spark, root).stored_admissions())


def department_census(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return census(batched(spark, root).stored_admissions(), as_of)


def image_intake_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Uploads of each UTC day: admitted, skipped by reason, and admitted for a patient who isn't stored."""
    c = F.col
    patients = batched(spark, root).upserted_patients().select(c("external_id").alias("patient_external_id"), F.lit(True).alias("known"))
    reasons = ingested(spark, root).join(patients, "patient_external_id", "left").groupBy(
        utc_day(c("modification_time")).alias("day"), "skip_reason").agg(
        F.count("*").alias("n"), F.count_if(c("known").isNull()).alias("unknown"))
    admitted = c("skip_reason").isNull()
    skipped = F.collect_list(F.when(~admitted, F.struct("skip_reason", "n")))
    return reasons.groupBy("day").agg(
        F.sum("n").alias("uploads"), F.coalesce(F.sum(F.when(admitted, c("n"))), F.lit(0)).alias("admitted"),
        F.map_from_entries(skipped).alias("skipped_by_reason"),
        F.coalesce(F.sum(F.when(admitted, c("unknown"))), F.lit(0)).alias("orphans"))


# ---------------------------------------------------------------- DuckDB SQL
_DAY = r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}}\n?') THEN try_cast(left({0}, 10) AS DATE) END"
DATED_CTE = f"""stored AS ({REPLACE_ADMISSIONS_SQL}),
days AS (SELECT patient_external_id AS patient, department, {_DAY.format("admission_date")} AS a,
                {_DAY.format("discharge_date")} AS d, discharge_date IS NULL AS open FROM stored),
dated AS (SELECT *, CASE WHEN open THEN 'open' WHEN a IS NULL OR d IS NULL THEN 'unreadable'
                         WHEN d < a THEN 'reversed' ELSE 'stay' END AS kind FROM days)"""

LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""WITH {DATED_CTE}
SELECT department, count(*) AS admissions, count(*) FILTER (kind = 'open') AS open, count(*) FILTER (kind = 'unreadable') AS unreadable,
       count(*) FILTER (kind = 'reversed') AS reversed, count(*) FILTER (kind = 'stay') AS stays,
       sum(d - a) FILTER (kind = 'stay') AS total_days, avg(d - a) FILTER (kind = 'stay') AS mean_days,
       median(d - a) FILTER (kind = 'stay') AS median_days, max(d - a) FILTER (kind = 'stay') AS max_days
FROM dated GROUP BY department"""

READMISSIONS_WITHIN_30_DAYS_SQL = f"""WITH {DATED_CTE},
stays AS (SELECT s.*, EXISTS (SELECT 1 FROM dated n WHERE n.patient = s.patient AND n.a > s.a
                              AND n.a BETWEEN s.d AND s.d + {READMISSION_DAYS}) AS again FROM dated s WHERE kind = 'stay')
SELECT department, count(DISTINCT patient) AS discharged_patients, count(DISTINCT patient) FILTER (again) AS readmitted_patients,
       count(DISTINCT patient) FILTER (again) / count(DISTINCT patient) AS rate
FROM stays GROUP BY department"""

DEPARTMENT_CENSUS_SQL = f"""WITH {DATED_CTE},
covered AS (SELECT *, unnest(generate_series(a, least(coalesce(d, DATE '{DEFAULT_AS_OF}'), DATE '{DEFAULT_AS_OF}'), INTERVAL 1 DAY))::DATE AS day
            FROM dated WHERE kind IN ('open', 'stay') AND a <= DATE '{DEFAULT_AS_OF}')
SELECT department, day, count(DISTINCT patient) AS patients, count(*) FILTER (a = day) AS arrivals, count(*) FILTER (d = day) AS discharges
FROM covered GROUP BY department, day"""

IMAGE_INTAKE_BY_DAY_SQL = f"""WITH files AS (SELECT CAST(modification_time AS DATE) AS day, skip_reason, patient_external_id FROM ({IMAGE_INGEST_SQL})),
patients AS (SELECT external_id FROM ({UPSERT_PATIENTS_SQL})),
reasons AS (SELECT day, skip_reason, count(*) AS n FROM files WHERE skip_reason IS NOT NULL GROUP BY ALL)
SELECT day, count(*) AS uploads, count(*) FILTER (skip_reason IS NULL) AS admitted,
       (SELECT coalesce(map_from_entries(list((skip_reason, n))), MAP {{}}) FROM reasons r WHERE r.day = f.day) AS skipped_by_reason,
       count(*) FILTER (skip_reason IS NULL AND patient_external_id NOT IN (SELECT external_id FROM patients)) AS orphans
FROM files f GROUP BY day"""

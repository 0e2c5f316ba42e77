"""Triage rule boundaries and id assignment on requests built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.operators import triage as T

SCHEMA = ("request_id long, received_at timestamp, name string, gender string, birth_date string, "
          "age int, blood_type string, vital_signs struct<temperature_celsius:double,"
          "oxygen_saturation:int,heart_rate:int,respiratory_rate:int,systolic_bp:int>, "
          "symptoms array<string>, risk_factors array<string>")
WHEN = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
BASE = dict(temperature_celsius=36.8, oxygen_saturation=98, heart_rate=75, respiratory_rate=16,
            systolic_bp=120)


def request(i, age=40, symptoms=(), when=WHEN, birth=None, **vitals):
    v = dict(BASE, **vitals)
    return (i, when, "Test Person", "F", birth, age, None,
            (v["temperature_celsius"], v["oxygen_saturation"], v["heart_rate"],
             v["respiratory_rate"], v["systolic_bp"]), list(symptoms), [])


def levels(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    scored = T.score(T.with_age(df)).orderBy("request_id")
    return [(r.level, r.reasons) for r in scored.collect()]


def test_base_case_is_leve(spark):
    assert levels(spark, [request(1)]) == [("leve", [])]


@pytest.mark.parametrize("vitals,level", [
    (dict(oxygen_saturation=91), "grave"), (dict(oxygen_saturation=92), "medio"),
    (dict(oxygen_saturation=94), "medio"), (dict(oxygen_saturation=95), "leve"),
    (dict(respiratory_rate=30), "medio"), (dict(respiratory_rate=31), "grave"),
    (dict(heart_rate=130), "medio"), (dict(heart_rate=131), "grave"),
    (dict(systolic_bp=89), "grave"), (dict(systolic_bp=90), "leve"),
    (dict(temperature_celsius=38.9), "leve"), (dict(temperature_celsius=39.0), "medio")])
def test_boundaries(spark, vitals, level):
    assert levels(spark, [request(1, **vitals)])[0][0] == level


def test_reasons_hold_only_the_deciding_tier(spark):
    got = levels(spark, [request(1, oxygen_saturation=91, heart_rate=120,
                                 symptoms=["dolor_toracico_fuerte", "alteracion_conciencia"])])
    assert got == [("grave", ["spo2_lt_92", "alteracion_conciencia", "dolor_toracico_fuerte"])]


def test_elderly_rule_and_exact_symptoms(spark):
    got = levels(spark, [request(1, age=70, symptoms=["tos"]), request(2, age=70, symptoms=["Tos"]),
                         request(3, age=69, symptoms=["tos"]),
                         request(4, age=70, temperature_celsius=38.0)])
    assert [g[0] for g in got] == ["medio", "leve", "leve", "medio"]


def test_age_from_birth_date(spark):
    when = dt.datetime(2023, 2, 28, 10, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([request(1, age=None, birth="2000-02-29", when=when)], SCHEMA)
    assert T.with_age(df).first().eff_age == 22


def test_intake_rules(spark):
    rows = [request(1), request(2, age=None), request(3, age=131), request(4, birth="2025-02-30"),
            request(5, oxygen_saturation=101), request(6, age=None, birth="2030-01-01")]
    df = spark.createDataFrame(rows, SCHEMA)
    blank = spark.createDataFrame([request(7)], SCHEMA).withColumn("name", F.lit(" \t "))
    got = T.validate_intake(df.unionByName(blank), dt.date(2026, 1, 1)).orderBy("request_id")
    assert [r.rejection_reason for r in got.collect()] == [
        None, "missing age", "invalid age", "invalid birth_date", "invalid vital_signs",
        "invalid birth_date", "missing name"]


def test_ids_count_up_per_day_and_refuse_past_9999(spark):
    rows = [request(i, when=WHEN + dt.timedelta(minutes=i)) for i in range(1, 4)]
    rows.append(request(9, when=WHEN + dt.timedelta(days=1)))
    df = spark.createDataFrame(rows, SCHEMA)
    existing = spark.createDataFrame([(dt.date(2025, 3, 1), 9997)], "day date, max_counter int")
    got = {r.request_id: (r.triage_id, r.refused)
           for r in T.assign_ids(df, existing).collect()}
    assert got == {1: ("TRIAGE-20250301-9998", False), 2: ("TRIAGE-20250301-9999", False),
                   3: (None, True), 9: ("TRIAGE-20250302-0001", False)}

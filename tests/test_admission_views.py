"""Boundary cases of the admission views, with expected rows. All admissions are made up for the tests."""

import datetime as dt

import pytest

from wardline.plans import admissions


@pytest.fixture(scope="module")
def stored(spark):
    rows = [("p1", "ICU", "2025-03-01", "2025-03-01"), ("p1", "ER", "2025-03-31", None),  # again after 30 days
            ("p2", "ICU", "2025-03-01", "2025-03-03"), ("p2", "ICU", "2025-03-02", "2025-03-05"),  # overlapping
            ("p3", "ICU", "2025-02-20", "2025-02-28"), ("p3", "ER", "2025-03-31", "2025-03-30"),  # after 31 days, reversed
            ("p4", "ICU", "2025-02-30", "2025-03-04"), ("p4", "ICU", "2025-12-30\n", "2026-02-01")]  # no such day; beyond the end
    return spark.createDataFrame(rows, "patient_external_id string, department string, admission_date string, discharge_date string")


def test_length_of_stay(stored):
    got = {r.department: tuple(r)[1:] for r in admissions.length_of_stay(stored).collect()}
    assert got == {"ICU": (6, 0, 1, 0, 5, 46, 9.2, 3.0, 33), "ER": (2, 1, 0, 1, 0, None, None, None, None)}


def test_readmissions(stored):
    # The overlapping admission of p2 counts only if it begins on or after the discharge, which it doesn't.
    assert [tuple(r) for r in admissions.readmissions(stored).collect()] == [("ICU", 4, 1, 0.25)]


def test_census(stored):
    got = {(r.department, r.day): tuple(r)[2:] for r in admissions.census(stored, dt.date(2025, 12, 31)).collect()}
    march = {day: got.get(("ICU", dt.date(2025, 3, day))) for day in range(1, 7)}
    assert march == {1: (2, 2, 1), 2: (1, 1, 0), 3: (1, 0, 1), 4: (1, 0, 0), 5: (1, 0, 1), 6: None}
    assert got["ICU", dt.date(2025, 12, 31)] == (1, 0, 0) and max(day for _, day in got) == dt.date(2025, 12, 31)
    assert sum(department == "ER" for department, _ in got) == (dt.date(2025, 12, 31) - dt.date(2025, 3, 31)).days + 1

"""First starts, orphans whose patient comes later, and triage rounds. Rows built here are made up for the tests."""

from pyspark.sql import functions as F
from wardline.plans import recovery, triage


def test_a_warm_start_adds_nothing(spark, sf001):
    rows = {(r.start, r.part): r for r in recovery.start_up_load(spark, sf001).collect()}
    assert all(rows["cold", part].added > 0 for part in ("patients", "admissions", "images", "radiographs"))
    assert all(rows["warm", part].added == 0 for part in ("patients", "admissions", "images", "radiographs"))
    assert [rows["warm", part].skipped for part in ("patients", "images")] == [True, False]
    for start in ("cold", "warm"):
        images, attached = rows[start, "images"], rows[start, "radiographs"]
        assert attached.added + attached.present + attached.orphans == images.added + images.present


def test_triage_rounds_number_each_day_without_gaps(spark, sf001):
    rows = triage.register_triage_in_rounds(spark, sf001).collect()
    assert {r["round"] for r in rows} == {1, 2} and all(r["round"] == 2 - r.request_id % 2 for r in rows)
    valid = triage.register_rows(spark, sf001).filter(F.col("status") == "registered").count()
    assert len(rows) == len({r.external_id for r in rows}) == valid
    days = {}
    for r in rows:
        days.setdefault(r.external_id[:-5], []).append((int(r.external_id[-4:]), r["round"], r.triaged_at, r.request_id))
    for numbers in days.values():
        assert [n for n, *_ in sorted(numbers)] == list(range(1, len(numbers) + 1))
        assert [rest for _, *rest in sorted(numbers)] == sorted(rest for _, *rest in numbers)

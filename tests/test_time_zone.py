"""Day boundaries, ids and report text do not depend on the session time zone."""

from wardline.plans import operations, report, triage


def collect_all(spark, root):
    days = sorted(tuple(r) for r in operations.daily_run_summary(spark, root).collect())
    ids = sorted(tuple(r) for r in triage.assign_triage_ids(spark, root).collect())
    windows = sorted((r.day, r.events) for r in operations.day_window(spark, root).collect())
    texts = sorted((r.day, r.text) for r in report.render(
        report.daily_report(spark, root), report._report_parts(
            spark, root, report.DEFAULT_FIRST, report.DEFAULT_LAST, 0.10)[3]).collect())
    return days, ids, windows, texts


def test_results_equal_in_another_session_zone(spark, sf001):
    utc = collect_all(spark, sf001)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = collect_all(spark, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted

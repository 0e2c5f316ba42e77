"""The daily report export is byte-stable and writes one file per day."""

import datetime as dt
import glob
import tempfile

from wardline.plans import report


def test_export_is_byte_stable_one_file_per_day(spark, sf001):
    first, last = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    out1 = tempfile.mkdtemp(prefix="wardline-report-", dir="/tmp")
    out2 = tempfile.mkdtemp(prefix="wardline-report-", dir="/tmp")
    a = {r.day: r.text for r in report.report_export(spark, sf001, first, last, out=out1).collect()}
    b = {r.day: r.text for r in report.report_export(spark, sf001, first, last, out=out2).collect()}
    assert a == b and len(a) == 31
    files = glob.glob(f"{out1}/day=*/part-*")
    assert len(files) == 31
    sample = a[dt.date(2025, 1, 8)]
    assert sample.startswith("# Daily report 2025-01-08") and "## Alerts" in sample

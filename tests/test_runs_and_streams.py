"""ETL runs, their re-runs and failures; streams against their batch results and restarts."""

import os
import tempfile

import pytest

from tests.compare import diff, spark_rows
from wardline.operators.store import BatchedRecords
from wardline.plans import operations, streams


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alert_stream_equals_feed_and_survives_restart(spark, request, folder):
    root = request.getfixturevalue(folder)
    work = tempfile.mkdtemp(prefix="wardline-alerts-", dir="/tmp")
    streams.run_alert_stream(spark, root, f"{work}/out", f"{work}/checkpoint")
    got = spark_rows(streams.alert_stream.emitted(spark, f"{work}/out"))
    want = spark_rows(operations.alerts_feed(spark, root))
    assert diff(got, want) == ([], [])
    streams.run_alert_stream(spark, root, f"{work}/out", f"{work}/checkpoint")
    assert len(spark_rows(streams.alert_stream.emitted(spark, f"{work}/out"))) == len(want)

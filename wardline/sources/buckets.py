"""Stores: Parquet tables on shared storage that change by small commits.

The rows of a keyed table lie in a fixed number of buckets by the hash of its first key column. A commit
writes new folders for the buckets it touches and then one log file that names them, for all tables of the
commit at once: readers see either every change of a run or none. Buckets that a run doesn't touch are neither read nor written. The
log also tells whether a run's changes are in, so a run that is started again after a crash never applies them twice.

A store has one writer at a time. Earlier folders stay where they are, so running readers aren't disturbed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wardline.session import together
from wardline.sources.tables import read_if_written

RUN_EVENT_SCHEMA = ("run_id string, event string, trigger_type string, event_at timestamp, "
                    "status string, records_processed int, records_rejected int, "
                    "images_processed int, error_message string")
BUCKETS = 16  # for a store of some gigabytes; give large ones more, so that a bucket stays a few tasks' work
BUCKET = "_bucket"
LOG = "_commits"
LOG_SCHEMA = "number long, run_id string, table string, bucket int, path string, schema string"
WHOLE = -1  # the bucket number of tables without a key


class Store:
    """The tables under one shared folder.

    Tables written by ``commit`` and ``commit_changes`` are read by ``current``. Tables written by ``append`` and
    ``write_run_partition`` only grow, by rows or by one partition a run, and are read by ``read``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame, key: str) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return [r[0] for r in rows.select(self.bucket(key)).distinct().collect()]

    def current(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The table as of the last commit, or None if it has none; only the given buckets if there are any given."""
        log = read_if_written(self.spark, f"{self.path}/{LOG}")
        if log is None:
            return None
        # One row a bucket, however many commits there were.
        last = log.where((F.col("table") == name) & F.col("bucket").isNotNull()).groupBy("bucket").agg(
            F.max(F.struct("number", "path", "schema")).alias("last")).select("bucket", "last.*").collect()
        if not last:
            return None
        newest = max(last, key=lambda r: r["number"])
        if newest["bucket"] == WHOLE:
            last = [newest]
        elif buckets is not None:
            last = [r for r in last if r["bucket"] in buckets]
        return self._read([r["path"] for r in last if r["path"]], StructType.fromJson(json.loads(newest["schema"])))

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self, name: str, df: DataFrame, run_id: str, key: tuple[str, ...] = ()) -> DataFrame:
        """Replace the whole table; returns it read back."""
        if key:
            return self.commit_changes(run_id, {name: (df, key)}, list(range(self.buckets)))[name]
        path = f"{self.path}/{name}/{run_id}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._log(run_id, [(name, WHOLE, path, df.schema.json())])
        return self._read([path], df.schema)

    def commit_changes(self, run_id: str, tables: dict[str, tuple[DataFrame, tuple[str, ...]]],
                       buckets: list[int], runs: tuple[str, ...] = ()) -> dict[str, DataFrame]:
        """Replace the given buckets of several tables, each given with its full key, in one step.

        ``runs`` names further runs whose changes are part of this commit.

        Rows are spread and sorted by the full key within their bucket, so one patient's many admissions
        don't end up in one task and files can be skipped by their smallest and largest keys.
        """
        def write(name: str, df: DataFrame, key: tuple[str, ...]) -> dict[int, str]:
            version = f"{self.path}/{name}/{run_id}-{uuid.uuid4().hex[:8]}"
            (df.withColumn(BUCKET, self.bucket(key[0])).repartitionByRange(BUCKET, *key).sortWithinPartitions(BUCKET, *key)
             .write.partitionBy(BUCKET).parquet(version))
            schema = StructType([*df.schema.fields, StructField(BUCKET, IntegerType())])
            filled = self._read([version], schema).select(BUCKET).distinct().collect()
            return {r[0]: f"{version}/{BUCKET}={r[0]}" for r in filled}

        written = dict(zip(tables, together(*(partial(write, name, *table) for name, table in tables.items()))))
        self._log(run_id, [(name, bucket, written[name].get(bucket), df.schema.json())
                           for name, (df, _) in tables.items() for bucket in buckets], runs)
        return {name: self._read(list(written[name].values()), df.schema) for name, (df, _) in tables.items()}

    def _log(self, run_id: str, entries: list[tuple], runs: tuple[str, ...] = ()) -> None:
        # A single file: it appears whole or not at all. Rows without a bucket only say that a run's changes are in.
        number = time.time_ns()
        also = [(number, run, name, None, None, None) for run in runs for name in {entry[0] for entry in entries}]
        rows = self.spark.createDataFrame([(number, run_id, *entry) for entry in entries] + also, LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/{LOG}")

    def committed(self, run_id: str, name: str) -> bool:
        """Whether this run's change of the table is in."""
        return bool(self.committed_runs([run_id], name))

    def committed_runs(self, run_ids: list[str], name: str) -> set[str]:
        """Those of the runs whose change of the table is in."""
        log = read_if_written(self.spark, f"{self.path}/{LOG}")
        if log is None:
            return set()
        return {r[0] for r in log.where(F.col("run_id").isin(run_ids) & (F.col("table") == name))
                .select("run_id").distinct().collect()}

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.path}/{name}")

    def write_run_partition(self, name: str, df: DataFrame) -> None:
        """Replace only this run's partition: a retried run id never duplicates rows."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pipeline_run_id").parquet(f"{self.path}/{name}"))

    def read(self, name: str) -> DataFrame | None:
        """A growing table, or None when nothing was written there yet."""
        return read_if_written(self.spark, f"{self.path}/{name}")

    def event(self, run_id, event, trigger_type, status, stats=None, error=None) -> None:
        self.events({run_id: stats or {}}, event, trigger_type, status, error)

    def events(self, runs: dict[str, dict], event, trigger_type, status, error=None) -> None:
        """The same event for several runs, each given with its counters."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(run_id, event, trigger_type, now, status, stats.get("records_processed"), stats.get("records_rejected"),
                 stats.get("images_processed"), error) for run_id, stats in runs.items()]
        self.append("run_events", self.spark.createDataFrame(rows, RUN_EVENT_SCHEMA))

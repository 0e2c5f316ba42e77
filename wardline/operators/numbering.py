"""Consecutive numbering within groups that never funnels a group into one task.

A plain ``row_number() over (partition by g order by o)`` sends each whole
group to one task; with one group holding a large share of the rows that
task becomes the job. Here the rows are range-partitioned on (g, o), so each
task holds a contiguous, size-balanced slice of the total order; rows are
written with their slice's number once, so that the numbering and the counts see
the same slices. Each slice's offset within its group comes from a small count of
rows per (slice, group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.session import fresh_dir


def number_within(df: DataFrame, groups: list[str], order: list[Column | str],
                  name: str = "n", slices: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group following ``order``.

    ``order`` must be a total order within each group for the numbers to be
    deterministic; they do not depend on how the rows are partitioned.
    """
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    keyed = (df.repartitionByRange(slices, *[F.col(g) for g in groups], *order_cols)
             .withColumn("_slice", F.spark_partition_id()))
    # Range bounds are sampled anew each time a plan runs: only a written slice number is lasting.
    folder = fresh_dir(spark, "numbering")
    keyed.write.parquet(folder)
    keyed = spark.read.schema(keyed.schema).parquet(folder)
    counts = keyed.groupBy("_slice", *groups).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", *groups,
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = keyed.select(
        "*", F.row_number().over(Window.partitionBy("_slice", *groups).orderBy(*order_cols))
        .alias("_local"))
    same = [local["_slice"] == offsets["_slice"], *[local[g].eqNullSafe(offsets[g]) for g in groups]]
    joined = local.join(offsets, same).select(*[local[c] for c in local.columns], offsets["_offset"])
    kept = [c for c in joined.columns if c not in ("_slice", "_offset", "_local")]
    return joined.select(*kept, (F.col("_offset") + F.col("_local")).cast("bigint").alias(name))

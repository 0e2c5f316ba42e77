"""The balanced numbering equals row_number, also with one group holding most rows.

The rows are generated here for the tests.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators.numbering import number_within


def test_matches_row_number_on_skewed_groups(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 17).cast("string"))).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("o"), "id")
    expected = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o", "id")))
    for slices in (1, 3, 7):
        got = number_within(rows, ["g"], ["o", "id"], slices=slices)
        assert got.select("g", "id", "n").exceptAll(expected.select("g", "id", "n")).isEmpty()
        assert got.count() == 3000


def test_global_numbering_without_groups(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("k"))
    got = sorted((r.k, r.n) for r in number_within(rows, [], ["k"], slices=4).collect())
    assert got == [(k, k + 1) for k in range(500)]


def test_large_input_keeps_every_row_and_number(spark):
    rows = spark.range(0, 300_000, 1, 16).select(
        F.when(F.col("id") % 1000 == 0, F.lit(None)).otherwise(F.date_add(F.lit("2025-01-01"), (F.col("id") % 7).cast("int"))).alias("day"),
        F.xxhash64("id").alias("at"), "id", F.repeat(F.lit("x"), 40).alias("note"))
    got = number_within(rows, ["day"], ["at", "id"], slices=13)
    groups = got.groupBy("day").agg(F.count("*").alias("rows"), F.countDistinct("n").alias("numbers"), F.max("n").alias("last"))
    assert got.select("id").distinct().count() == 300_000
    assert groups.where("rows != numbers OR rows != last").isEmpty()

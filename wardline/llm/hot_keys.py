"""Join places to the first place of their key, also when one key holds a large share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import fresh_dir

SHARE = 1000


def join_first_places(places: DataFrame, key: str, place: list[str]) -> DataFrame:
    """The places whose key stands in several, each with ``first``: the smallest place of that key.

    Keys with more than one in ``SHARE`` of these places are fewer than ``SHARE``, however large the table; they are
    broadcast, so their places stay where they are. The others are joined by a shuffle.
    """
    spark = places.sparkSession
    folder = f"{fresh_dir(spark, 'first-places')}/first"
    where = F.struct(*place)
    (places.groupBy(key).agg(F.min(where).alias("first"), F.max(where).alias("final"), F.count("*").alias("places"))
     .where("first != final").drop("final").write.parquet(folder))
    first = spark.read.parquet(folder)
    most = (first.agg(F.sum("places")).first()[0] or 0) / SHARE
    hot = F.broadcast(first.where(F.col("places") > most).drop("places"))
    common = places.join(hot, key)
    others = places.join(hot, key, "left_anti").join(first.where(F.col("places") <= most).drop("places"), key)
    return common.unionByName(others)

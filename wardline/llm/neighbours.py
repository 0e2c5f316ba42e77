"""Nearest vectors by collision counting on single random projections.

Vectors are dealt into blocks. In a block every projection keeps its values as a sorted array. A
query opens a window around its own value in each array and widens all windows together, which is
hashing with wider and wider buckets without building them again. Vectors that lie in enough of
the windows are verified with their true distance. The search ends when the wanted number of verified
vectors lie within the radius that the windows stand for: nearer ones would have been met before.

The queries are dealt into groups as well, and each group meets each block once, so a task holds a
block and a group whatever the table's size. Vectors that are null, zero, or hold null or non-finite
components take no part, nor do rows with a null vec_id. Only vectors of equal length are compared.
Of repeated rows each is a candidate. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.sources.tables import read_table

BLOCK = 8192
GROUP = 4096
PROJECTIONS = 48
# Half a window's width for radius 1, and the share of windows a vector within the radius falls short of
# about once in five hundred.
HALF_WIDTH = 1.36
SHARE = 0.66
WIDEN = 1.25


class SortedProjections:
    """One block of vectors with a sorted array for each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.Generator(np.random.PCG64(7)).standard_normal((vectors.shape[1], PROJECTIONS))
        values = (vectors @ self.lines).T
        self.order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, self.order, 1)
        self.spread = float(values.std()) or 1.0

    def nearest(self, query: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the nearest vectors, without the query's own row."""
        size = len(self.ids)
        centre = query @ self.lines
        low = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        high = low.copy()
        met = np.zeros(size, np.int64)
        distance = np.full(size, np.inf)
        radius = self.spread / 4
        while True:
            new = []
            for i, (values, order) in enumerate(zip(self.values, self.order)):
                a = np.searchsorted(values, centre[i] - HALF_WIDTH * radius)
                b = np.searchsorted(values, centre[i] + HALF_WIDTH * radius, side="right")
                new += [order[a : low[i]], order[high[i] : b]]
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            met += np.bincount(np.concatenate(new), minlength=size)
            fresh = np.flatnonzero((met >= SHARE * PROJECTIONS) & np.isinf(distance))
            distance[fresh] = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(1))
            distance[fresh[self.ids[fresh] == own]] = np.nan
            if (distance <= radius).sum() >= count or (high - low).min() == size:
                break
            radius *= WIDEN
        found = np.flatnonzero(np.isfinite(distance))
        found = found[np.lexsort((self.ids[found], distance[found]))][:count]
        return self.ids[found], distance[found]


def usable(vector: str) -> Column:
    """Whether a vector has finite components that are not all zero."""
    x = F.col(vector)
    return (x.isNotNull() & F.exists(x, lambda v: v != 0)
            & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))


def search(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score: the ``count`` nearest other vectors of each query by Euclidean distance."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & usable("vector")).withColumn("length", F.size("vector"))
    total, asking = vectors.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    blocks, groups = -(-total // BLOCK) or 1, -(-asking // GROUP) or 1
    place = F.xxhash64("vec_id")
    rows = vectors.withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = vectors.where("asks").withColumn("group", F.pmod(place, F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return ids, flat.reshape(len(ids), -1)

    def meet(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            index = SortedProjections(*matrix(block))
            for own, query in zip(*matrix(asked)):
                ids, distances = index.nearest(query, own, count)
                found.append((np.full(len(ids), own), ids, distances))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64()])],
                        ["query_id", "vec_id", "score"])

    keys = ["length", "block", "group"]
    near = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    return search(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)

"""Exact Jaccard joins inside groups of texts, by pivots in the metric space of shingle sets.

The Jaccard distance is a metric. In each region a few texts serve as pivots, and every text is
measured against them. A text near a pivot is linked to it. If no text lies between the link radius
and a text's own distance plus the radius, seen from one pivot, all its partners are linked to that
pivot already and the text is done. The others fall into Voronoi regions, each to its nearest pivot and,
by the triangle inequality, to every pivot at most two radii farther away; so two texts within
the radius always share a region. Regions are split again until a text-by-text
comparison is cheap. What is returned are links that connect exactly the texts that any chain
of near pairs connects, without listing all pairs of a large group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.words import set_key, shingle_sets, text_slices
from wardline.session import fresh_dir

PIVOTS = 4
SMALL = 64
LARGEST = 4000
ROUNDS = 3
BITMAP = 1 << 15  # bits in one bitmap of Spark's
SLOTS_EACH = 16
MOST_SLOTS = 1 << 26


class Sets:
    """Shingle sets of texts, with shared numbers for equal shingles."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        self.numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.seen = np.zeros(len(self.numbers) + 1, bool)
        self.percent = percent

    def rows(self, region: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingle numbers of the region's texts one after another, and where each text begins."""
        sizes = self.sizes[region]
        starts = np.cumsum(sizes) - sizes
        flat = np.arange(sizes.sum()) + np.repeat(self.ends[region] - sizes - starts, sizes)
        return self.numbers[flat], starts

    def compare(self, one: int, region: np.ndarray, rows: np.ndarray, starts: np.ndarray):
        """Distance of each text of the region to one text, and whether it is near enough for a link."""
        own = self.numbers[self.ends[one] - self.sizes[one] : self.ends[one]]
        self.seen[own] = True
        shared = np.add.reduceat(self.seen[rows].astype(np.int64), starts)
        self.seen[own] = False
        union = self.sizes[region] + self.sizes[one] - shared
        return 1 - shared / union, 100 * shared >= self.percent * union


def open_texts(distance: np.ndarray, linked: np.ndarray, radius: float) -> np.ndarray:
    """Texts whose partners may not all be linked to one pivot yet."""
    gap = np.where(linked, np.inf, distance).min(0)
    return ~(linked & (distance + radius < gap - 1e-9)).any(1)


def links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between non-empty sets that join the same sets as all near pairs do."""
    space = Sets(sets, percent)
    radius = 1 - percent / 100
    label = np.arange(len(sets))
    waiting = [label.copy()]
    while waiting:
        region = waiting.pop()
        if len(region) < 2 or (label[region] == label[region[0]]).all():
            continue
        rows, starts = space.rows(region)
        split = len(region) > SMALL
        pivots = range(0, len(region), -(-len(region) // PIVOTS)) if split else range(len(region) - 1)
        measured, near = [], []
        for i in pivots:
            rest = slice(0 if split else i + 1, None)
            base = 0 if split else starts[i + 1]
            distance, linked = space.compare(region[i], region[rest], rows[base:], starts[rest] - base)
            for j in np.flatnonzero(linked) + rest.start:
                a, b = label[region[i]], label[region[j]]
                if a != b:
                    label[label == max(a, b)] = min(a, b)
                    yield int(region[i]), int(region[j])
            if split:
                measured.append(distance)
                near.append(linked)
        if not split:
            continue
        distance, linked = np.column_stack(measured), np.column_stack(near)
        still = open_texts(distance, linked, radius)
        distance, region = distance[still], region[still]
        inside = distance <= distance.min(1, keepdims=True) + 2 * radius + 1e-9
        if len(region) and inside.sum(0).max() > 0.8 * len(linked):
            # Nothing to gain from regions here: compare text by text.
            rows, starts = space.rows(region)
            for i in range(len(region) - 1):
                if (label[region[i:]] == label[region[i]]).all():
                    break
                _, hit = space.compare(region[i], region[i + 1 :], rows[starts[i + 1] :], starts[i + 1 :] - starts[i + 1])
                for j in np.flatnonzero(hit) + i + 1:
                    a, b = label[region[i]], label[region[j]]
                    if a != b:
                        label[label == max(a, b)] = min(a, b)
                        yield int(region[i]), int(region[j])
        else:
            waiting.extend(region[inside[:, p]] for p in range(inside.shape[1]))


def _sharing(marks: DataFrame) -> DataFrame:
    """The rows (mark, key) of the marks that several keys have, with the smallest of these keys as ``a``."""
    first = marks.groupBy("mark").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a < last")
    return marks.join(first.select("mark", "a"), "mark")


def candidate_groups(marks: DataFrame) -> DataFrame:
    """node and component of all keys that share a mark, directly or by a chain; rows are (mark, key)."""
    folder = f"{fresh_dir(marks.sparkSession, 'marks')}/marks"
    marks.write.parquet(folder)
    marks = marks.sparkSession.read.parquet(folder)
    return components(_sharing(marks).where("key != a").select("a", F.col("key").alias("b")))


def mark_groups(marks: DataFrame) -> DataFrame:
    """region and key of all keys that share a mark; rows are (mark, key) and are read twice.

    Each mark is a region of its own, and marks that the same keys share are one. Chains of chance
    hits can't grow together here, as they do in ``candidate_groups`` the more texts there are. In return a key
    is in as many regions as it has marks, so this suits texts with few marks each.
    """
    folder = f"{fresh_dir(marks.sparkSession, 'marks')}/sharing"
    _sharing(marks).select("mark", "key").distinct().write.parquet(folder)
    sharing = marks.sparkSession.read.parquet(folder)
    same = F.xxhash64(F.count("*"), F.min("key"), F.bit_xor(F.xxhash64("key"))).alias("region")
    return sharing.join(sharing.groupBy("mark").agg(same), "mark").select("region", "key").distinct()


def probably_in(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """All rows whose integer ``name`` is in ``wanted``, and a few others: to be used ahead of a join that shuffles long texts.

    Every wanted value sets one bit in bitmaps of 8 MB at most; beyond some millions of values more other rows pass.
    """
    slots = min(MOST_SLOTS, max(BITMAP, 1 << (SLOTS_EACH * wanted.count()).bit_length()))
    slot = F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(slots))
    part, place = F.floor(slot / BITMAP), slot % BITMAP
    bitmaps = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substr("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.join(F.broadcast(bitmaps), part == F.col("_part")).where(hit).select(rows.columns)


def near_links(members: DataFrame, texts_of: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """a and b: links between keys of one region whose shingle sets are near.

    ``members`` has region, key and where the text is, each key once in a region; ``texts_of`` gives region
    and text of such rows. Only regions too large for one task have their texts written; the others' texts
    go straight to their task.
    """
    spark = members.sparkSession
    folder = fresh_dir(spark, "regions")
    radius = 1 - percent / 100
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    large = _large(members)
    found = [_small_regions(texts_of(members.join(large, "region", "left_anti")), words, percent)]
    if large.isEmpty():
        return found[0]
    texts = _with_own_key(texts_of(members.join(large, "region", "left_semi")), words)
    for turn in range(ROUNDS + 1):
        texts.write.parquet(f"{folder}/{turn}")
        texts = spark.read.parquet(f"{folder}/{turn}")
        large = _large(texts)
        found.append(_small_regions(texts.join(large, "region", "left_anti"), words, percent))
        if large.isEmpty():
            break
        rest = texts.join(large, "region")
        if turn == ROUNDS:
            found.append(_small_regions(_blocks(rest), words, percent))
            break
        measured = _measure(rest.drop("count"), words, percent)
        measured.write.parquet(f"{folder}/{turn}-measured")
        measured = spark.read.parquet(f"{folder}/{turn}-measured")
        each = measured.select("region", "key", "text", "distances", F.posexplode("pivots").alias("place", "pivot")).select(
            "region", "key", "place", "pivot", F.col("distances")[F.col("place")].alias("distance"))
        linked = F.col("distance") <= radius + 1e-12
        found.append(each.where(linked & (F.col("key") != F.col("pivot"))).select(F.col("pivot").alias("a"), F.col("key").alias("b")))
        gaps = (each.groupBy("region", "place").agg(F.coalesce(F.min(F.when(~linked, F.col("distance"))), F.lit(9.0)).alias("gap"))
                .groupBy("region").agg(F.sort_array(F.collect_list(F.struct("place", "gap")))["gap"].alias("gaps")))
        done = F.exists(F.arrays_zip("distances", "gaps"),
                        lambda x: (x["distances"] <= radius + 1e-12) & (x["distances"] + radius < x["gaps"] - 1e-9))
        near = F.array_min("distances") + 2 * radius + 1e-9
        texts = (measured.join(gaps, "region").where(~done).withColumn("near", near)
                 .select("region", "key", "text", "near", F.posexplode("distances").alias("place", "distance"))
                 .where("distance <= near").select(F.xxhash64("region", "place").alias("region"), "key", "text"))
    links_found = found[0]
    for more in found[1:]:
        links_found = links_found.unionAll(more)
    return links_found


def _large(members: DataFrame) -> DataFrame:
    """region and count of the regions with too many texts for one task."""
    return members.groupBy("region").count().where(F.col("count") > LARGEST)


def _with_own_key(texts: DataFrame, words: int) -> DataFrame:
    """region, key and text, where the key is that of the text's own set: a repeated doc_id may hold several texts."""
    def run(batches):
        for part in text_slices(batches):
            keys = [set_key(own) if len(own) else None for own in shingle_sets(part.column("text"), words)]
            yield pa.RecordBatch.from_arrays([part.column("region"), pa.array(keys, pa.int64()), part.column("text")],
                                             ["region", "key", "text"])

    return (texts.select("region", "text").mapInArrow(run, "region long, key long, text string")
            .where("key IS NOT NULL").dropDuplicates(["region", "key"]))


def _blocks(rest: DataFrame) -> DataFrame:
    """Deal large regions into groups, and put every two groups together in a region of their own."""
    groups = F.ceil(F.col("count") * 2 / LARGEST).cast("int")
    own = F.pmod(F.xxhash64("key"), groups).cast("int")
    return (rest.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), groups - 1)))
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "key", "text"))


def _measure(rest: DataFrame, words: int, percent: int) -> DataFrame:
    """Add the keys of the region's pivots, and the distance to each."""
    order = F.xxhash64("key")
    pivots = (rest.groupBy("region", F.pmod(order, F.lit(PIVOTS)).alias("n")).agg(F.min_by(F.struct("key", "text"), order).alias("p"))
              .groupBy("region").agg(F.sort_array(F.collect_list("p")).alias("p")))

    def run(batches):
        held, sets = None, []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["region"] != held:
                    held, sets = row["region"], list(shingle_sets(pa.array([p["text"] for p in row["p"]]), words))
                own = next(shingle_sets(pa.array([row["text"]]), words))
                shared = [len(np.intersect1d(own, s, assume_unique=True)) for s in sets]
                out.append({"region": held, "key": row["key"], "text": row["text"], "pivots": [p["key"] for p in row["p"]],
                            "distances": [1 - n / (len(own) + len(s) - n) for n, s in zip(shared, sets)]})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("region", pa.int64()), ("key", pa.int64()), ("text", pa.string()),
                        ("pivots", pa.list_(pa.int64())), ("distances", pa.list_(pa.float64()))])
    return rest.join(pivots, "region").mapInArrow(
        run, "region long, key long, text string, pivots array<long>, distances array<double>")


def _small_regions(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links inside regions that fit one task; texts with equal sets count once."""
    def run(batches):
        held, sets = None, {}

        def close():
            keys = list(sets)
            pairs = [(keys[i], keys[j]) for i, j in links(list(sets.values()), percent)] if len(keys) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*pairs)) or [[], []])], ["a", "b"])

        for part in text_slices(batches):
            for region, own in zip(part.column("region").to_pylist(), shingle_sets(part.column("text"), words)):
                if region != held:
                    yield close()
                    held, sets = region, {}
                if len(own):
                    sets[set_key(own)] = own
        yield close()

    return texts.select("region", "text").repartition("region").sortWithinPartitions("region").mapInArrow(run, "a long, b long")

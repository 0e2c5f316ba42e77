"""Link documents whose word shingles are nearly the same, exactly and at any group size.

Documents with equal shingle sets count as one set from the start. Marks then bring together all
sets that can be near at all: two near sets always share one of their rarest shingles, if both rank shingles
alike and take as many as the similarity lets them miss, and one more. Groups of sets that share marks are
joined exactly by pivots, Voronoi regions and the triangle inequality (see ``regions``).

Rarity is counted exactly over all documents. Tasks send the distinct shingles of a block of texts as sorted,
compressed runs, one for each radix; whoever merges a radix sends back only the shingles that several sets
hold, with their counts. A shingle of one set alone brings nothing together, so it never becomes a mark, and most
documents have none. Near sets are also of similar size, so marks hold only between neighbouring size levels.

A document without words, or with a null text, has no shingles and is linked with nothing. Fewer
words than a shingle make one shingle of them all. Rows with a null doc_id are left out. Repeated
rows are equal sets and keep one result row each. Texts count whole, whatever their length. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.regions import candidate_groups, near_links, probably_in
from wardline.llm.runs import pack, unpack
from wardline.llm.words import mix, set_key, shingle_sets, text_slices
from wardline.session import fresh_dir
from wardline.sources.tables import read_table

BLOCK_BYTES = 4 << 20
HASH_BITS = 48  # marks only bring texts together that are then compared, so shorter hashes do
NUMBER_BITS = 40  # for the shared shingles of one radix


def shingle_blocks(docs: DataFrame, words: int, radixes: int) -> DataFrame:
    """Rows of two kinds for each block of texts: its distinct shingles by radix, and one row with its documents.

    The latter has doc_id, number of shingles and set key of each document (null for an empty set), and the
    block's distinct sets as places among its shingles.
    """
    def run(batches):
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
            keys, sizes, sets = [], [], {}
            for piece in text_slices([part]):
                for own in shingle_sets(piece.column("text"), words):
                    keys.append(int(set_key(own)) if len(own) else None)
                    sizes.append(len(own))
                    if len(own):
                        sets[keys[-1]] = np.unique(own >> np.uint64(64 - HASH_BITS)).astype(np.int64)
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
            shingles, place, held = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
            edges = np.searchsorted(shingles, np.arange(radixes + 1) * 2**HASH_BITS // radixes).tolist()
            runs = [(r, pack(shingles[i:j], held[i:j])) for r, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
            rows = len(runs) + 1
            lists = [pa.ListArray.from_arrays(pa.array([0] * rows + [len(c)], pa.int32()), c) for c in (
                part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(list(sets), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + number] * rows), pa.array([r for r, _ in runs] + [None], pa.int32()), pa.array([r for _, r in runs] + [None], pa.binary()),
                 pa.array([None] * len(runs) + [pack(owner, place)], pa.binary()), *lists],
                ["block", "radix", "run", "places", "doc_ids", "sizes", "keys", "sets"])

    return docs.mapInArrow(run, "block long, radix int, run binary, places binary, doc_ids array<long>, sizes array<long>, "
                                "keys array<long>, sets array<long>")


def _shared(group: pa.Table) -> pa.Table:
    """For each run of one radix its number of shingles, and place, number and count of those that several sets hold.

    The numbers follow the order of hashes within the radix, so they stand for the shingles and take little room.
    """
    runs = [unpack(run, 2) for run in group.column("run").to_pylist()]
    _, at = np.unique(np.concatenate([r[0] for r in runs]), return_inverse=True)
    counts = np.zeros(len(at), np.int64)
    np.add.at(counts, at, np.concatenate([r[1] for r in runs]))
    numbers = np.cumsum(counts > 1)
    found, start = [], 0
    for own, _ in runs:
        place = at[start : start + len(own)]
        start += len(own)
        several = np.flatnonzero(counts[place] > 1)
        found.append(pack(several, numbers[place[several]], counts[place[several]]))
    return pa.table([group.column("block"), group.column("radix"), pa.array([len(r[0]) for r in runs], pa.int64()), pa.array(found, pa.binary())],
                    ["block", "radix", "size", "shared"])


def _marks(percent: int):
    """The marks of a block's sets: the shared ones among as many rarest shingles as a near set may lack, and one more."""
    def choose(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        keys = np.array(blocks.column("sets")[0].as_py() if len(blocks) else [], np.int64)
        chosen = np.isin(keys, blocks.column("chosen")[0].as_py() or [] if len(blocks) else [])
        owner, place = unpack(blocks.column("places")[0].as_py(), 2) if len(keys) else np.zeros((2, 0), np.int64)
        totals = totals.sort_by("radix")
        sizes = totals.column("size").to_numpy()
        count, shingle = np.ones(sizes.sum(), np.int64), np.zeros(sizes.sum(), np.int64)
        for radix, first, shared in zip(totals.column("radix").to_pylist(), np.cumsum(sizes) - sizes, totals.column("shared").to_pylist()):
            several, own, held = unpack(shared, 3)
            shingle[first + several], count[first + several] = own + (radix << NUMBER_BITS), held
        size = np.bincount(owner, minlength=len(keys))
        alone = np.bincount(owner[count[place] == 1], minlength=len(keys))
        several = (count[place] > 1) & chosen[owner]
        owner, place = owner[several], place[several]
        order = np.lexsort((shingle[place], count[place], owner))
        owner, place = owner[order], place[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner) + alone[owner]
        taken = rank < (size + 1 + (-percent * size // 100))[owner]
        owner, place = owner[taken], place[taken]
        # Sizes of near sets lie in the same level or in neighbouring ones.
        level = np.floor(np.log(np.maximum(size, 1)) / np.log(100 / percent) + 1e-9).astype(np.int64)[owner] if percent < 100 else size[owner]
        marks = [mix(mix(shingle[place].view(np.uint64)) + (level + more).astype(np.uint64)).view(np.int64) for more in (0, 1)]
        return pa.table([pa.array(np.concatenate(marks)), pa.array(np.tile(keys[owner], 2))], ["mark", "key"])

    return choose


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links of near documents reach.

    Documents are near when their sets of ``words``-word shingles share ``percent`` of their union.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    spark = docs.sparkSession
    folder = f"{fresh_dir(spark, 'sets')}/blocks"
    shingle_blocks(docs, words, int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    keys = blocks.where("radix IS NULL").select(F.inline(F.arrays_zip("doc_ids", "sizes", "keys"))).toDF("doc_id", "n_shingles", "key")
    shared = blocks.where("radix IS NOT NULL").select("block", "radix", "run").groupBy("radix").applyInArrow(
        _shared, "block long, radix int, size long, shared binary")
    # Copies in several blocks are one set: the first block that holds it gives its marks.
    chosen = (blocks.where("radix IS NULL").select("block", F.explode("sets").alias("key")).groupBy("key").agg(F.min("block").alias("of"))
              .groupBy("of").agg(F.collect_list("key").alias("chosen")))
    marks = blocks.where("radix IS NULL").select("block", "places", "sets").join(chosen, F.col("block") == F.col("of"), "left").select(
        "block", "places", "sets", "chosen").groupBy("block").cogroup(
        shared.groupBy("block")).applyInArrow(_marks(percent), "mark long, key long")
    groups = candidate_groups(marks)
    one_each = keys.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    members = groups.join(one_each, F.col("node") == F.col("key")).select(F.col("component").alias("region"), "key", "doc_id")
    joined = components(near_links(members, lambda some: probably_in(docs, some, "doc_id").join(some, "doc_id"), words, percent))
    sets = one_each.join(joined, F.col("key") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "key").alias("joined"))
    least = sets.groupBy("joined").agg(F.min("doc_id").alias("component_id"))
    of_key = sets.select("key", "joined").join(least, "joined").select(F.col("key").alias("of"), "component_id")
    return keys.join(of_key, F.col("key") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies of a document with a smaller doc_id, with all their columns."""
    copies = link_documents(docs, words, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the group of those sharing 90 percent of their three-word shingles."""
    return link_documents(read_table(spark, root, "documents"), words=3, percent=90)

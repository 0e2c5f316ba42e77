"""Find and remove documents that hold benchmark items, even with passages in another order.

Rolling (Karp-Rabin) hashes of five words are the seeds that a document and an item share. Seeds
that follow each other in both texts make a match. Greedy string tiling then marks the longest
match, cuts the others to what is still unmarked, and goes on while matches of five words or more
are left. An item counts as held when the marked words cover 80 percent of it, so passages moved
around are found and texts that only share common phrases are not.

The benchmark is handled in blocks of bounded size, each sent to all tasks; documents are never
shuffled. Items of fewer than five words, and null or empty texts on either side, match nothing.
Each repeated row of documents or items is judged by itself.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import run_hashes, text_slices, word_spans
from wardline.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.8
BLOCK_BYTES = 64 << 20


class Items:
    """The seeds of one block of benchmark items."""

    def __init__(self, ids: list, texts: pa.Array):
        hashes, starts, ends = word_spans(texts)
        seeds, first = run_hashes(hashes, starts, ends, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        self.ids, self.sizes = ids, ends - starts
        self.seeds = seeds[order]
        self.item = np.searchsorted(ends, first[order], side="right")
        self.place = first[order] - starts[self.item]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self.seeds >> np.uint64(44)] = True

    def found(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, words covered) of each text that holds enough of an item."""
        hashes, starts, ends = word_spans(texts)
        seeds, first = run_hashes(hashes, starts, ends, SEED_WORDS)
        near = np.flatnonzero(self.marks[seeds >> np.uint64(44)])
        seeds, first = seeds[near], first[near]
        low, high = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, side="right")
        hit = np.flatnonzero(high > low)
        rows = np.searchsorted(ends, first[hit], side="right")
        for row in np.unique(rows).tolist():
            here = hit[rows == row] if len(hit) < 1000 else hit[slice(*np.searchsorted(rows, [row, row + 1]))]
            pairs = defaultdict(list)
            for a, b, at in zip(low[here].tolist(), high[here].tolist(), (first[here] - starts[row]).tolist()):
                for k in range(a, b):
                    pairs[int(self.item[k])].append((int(self.place[k]), at))
            for item, places in pairs.items():
                needed = COVERAGE * self.sizes[item]
                # Marked words all lie in seeds, so too few seeds settle the question.
                if SEED_WORDS * len({i for i, _ in places}) >= needed:
                    covered = tiled(places)
                    if covered >= needed:
                        yield row, item, covered


def tiled(places: list[tuple[int, int]]) -> int:
    """Words marked by greedy string tiling, from the (item, text) places of shared seeds."""
    matches, runs = [], {}
    for i, j in sorted(places, key=lambda p: (p[1] - p[0], p[0])):
        run = runs.get(j - i)
        if run and run[0] + run[2] == i:
            run[2] += 1
        else:
            runs[j - i] = run = [i, j, 1]
            matches.append(run)
    heap = [(-(n + SEED_WORDS - 1), i, j) for i, j, n in matches]
    heapq.heapify(heap)
    in_item, in_text = set(), set()
    while heap:
        size, i, j = heapq.heappop(heap)
        free = [k for k in range(-size) if i + k not in in_item and j + k not in in_text]
        if len(free) == -size:
            in_item.update(range(i, i - size))
            in_text.update(range(j, j - size))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= SEED_WORDS:
                    heapq.heappush(heap, (start - k, i + free[start], j + free[start]))
                start = k
    return len(in_item)


def item_blocks(benchmark: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[Items]:
    """The benchmark in blocks of about ``limit`` bytes, each small enough to send to every task."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // limit)
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(count)) == block).toArrow()
        if part.num_rows:
            yield Items(part.column("item_id").to_pylist(), part.column("text").combine_chunks())


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, item_words, covered_words and coverage for each item a document holds."""
    docs = docs.select("doc_id", "text")
    id_type = pa.int64()
    schema = "doc_id long, item_id long, item_words long, covered_words long, coverage double"

    def find(items: Items):
        def run(batches):
            for part in text_slices(batches):
                ids = part.column("doc_id").to_pylist()
                rows = [(ids[row], items.ids[item], int(items.sizes[item]), covered, covered / items.sizes[item])
                        for row, item, covered in items.found(part.column("text"))]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [id_type] * 4 + [pa.float64()])],
                    ["doc_id", "item_id", "item_words", "covered_words", "coverage"])
        return docs.mapInArrow(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        found = found.unionAll(find(items))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def drop(items: Items):
        def run(batches):
            for part in text_slices(batches):
                keep = np.ones(part.num_rows, bool)
                keep[[row for row, _, _ in items.found(part.column("text"))]] = False
                yield part.filter(pa.array(keep))
        return run

    for items in item_blocks(benchmark):
        docs = docs.mapInArrow(drop(items), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it covers."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

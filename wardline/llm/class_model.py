"""Score texts with a class-based bigram language model.

Exchange clustering gives every training word a class: a word moves to the class under which the class
bigrams of the training texts are most likely. It begins on the driver with the most frequent words, one after
the other. Then rounds in Spark place all words: each word's neighbours are counted by class, and the words move
at once, measured against the class bigrams of the round before. A word's probability is that of its class after
the class before, times its share of the class. Words seen once tell how likely each class is to hold an
unseen word, and a plain unigram model is mixed in, so no text has probability zero.

Texts are read once and kept as numbers into the sorted distinct words of their batch. What is known of
a word is joined over all batches in one of many ranges of word hashes and sent back to the batches that need it,
so no task holds the vocabulary. Only two tables of bounded size reach the driver: the bigrams of the
frequent words, and those of the classes.

Each text ends with an end token, which is all that null and empty texts have. Rows with a null doc_id train
the model. Repeated rows count each time. Without training rows every token is unseen.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import text_slices, word_spans
from wardline.session import fresh_dir
from wardline.sources.tables import read_table

BATCH_TOKENS = 4_000_000
FREQUENT = 2000
CLASSES = 48
PASSES = 6
ROUNDS = 3
RANGE_WORDS = 50_000
MIXED = 0.9
CLASS_ROWS = "batch long, part long, classes binary, n binary"
END, OTHER = 0, 1  # symbols before those of the frequent words, and classes before those of words


def numbered_texts(docs: DataFrame, held_out: Column, folder: str) -> DataFrame:
    """Write batches of texts: distinct words, their counts in training texts, and each text's words as numbers."""
    def run(batches):
        held: list[tuple] = []
        base = TaskContext.get().partitionId() << 32

        def close():
            nonlocal base
            ids, out, sizes, tokens = (np.concatenate(c) if i else sum(c, []) for i, c in enumerate(zip(*held)))
            words, numbers = np.unique(tokens, return_inverse=True)
            counts = np.bincount(numbers[np.repeat(~out, sizes)], minlength=len(words))
            row = {"batch": base, "words": words.tobytes(), "counts": counts.astype("<u4").tobytes(), "doc_ids": ids,
                   "held_out": out.tolist(), "sizes": sizes.tolist(), "numbers": numbers.astype("<u4").tobytes()}
            base += 1
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        waiting = 0
        for part in text_slices(batches):
            hashes, starts, ends = word_spans(part.column("text"))
            held.append((part.column("doc_id").to_pylist(), part.column("held").to_numpy(zero_copy_only=False).astype(bool),
                         ends - starts + 1, np.insert(hashes, ends, np.uint64(END))))
            waiting += len(held[-1][3])
            if waiting >= BATCH_TOKENS:
                yield close()
                waiting = 0
        if held:
            yield close()

    schema = pa.schema([("batch", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())), ("numbers", pa.binary())])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held"))
    spark, name = docs.sparkSession, f"class_model_{uuid4().hex}"
    # Stored in buckets, the batches need no shuffle when they meet what is known of their words.
    (texts.mapInArrow(run, "batch long, words binary, counts binary, doc_ids array<long>, held_out array<boolean>, "
                           "sizes array<long>, numbers binary")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch").option("compression", "zstd").option("path", folder).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes, the files stay
    return stored


def word_counts(texts: DataFrame, folder: str) -> DataFrame:
    """Write word and n, its count in all training texts."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["words"], np.int64)[seen]), pa.array(counts[seen])], ["word", "n"])

    rows = texts.select("words", "counts").mapInArrow(run, "word long, n long")
    rows.groupBy("word").agg(F.sum("n").alias("n")).write.option("compression", "zstd").parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def symbols(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Symbol of each word: end, other, or its place among the sorted frequent words."""
    place = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
    known = frequent[place] == words if len(frequent) else np.zeros(len(words), bool)
    return np.where(words == END, END, np.where(known, place + 2, OTHER))


def frequent_bigrams(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one in the training texts."""
    size = len(frequent) + 2

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                numbers = np.frombuffer(row["numbers"], "<u4")
                seen = symbols(np.frombuffer(row["words"], np.uint64), frequent)[numbers]
                before = np.insert(seen[:-1], 0, END)
                trains = np.repeat(~np.array(row["held_out"]), row["sizes"])
                pairs = np.bincount((before * size + seen)[trains], minlength=1)
                cells = np.flatnonzero(pairs)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(pairs[cells])], ["cell", "n"])

    # At most (FREQUENT + 2) squared rows, however large the corpus.
    cells = (texts.select("words", "held_out", "sizes", "numbers").mapInArrow(run, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(size * size)
    table[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return table.reshape(size, size)


def weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """Class of each symbol; end and other keep classes 0 and 1 to themselves."""
    size = len(pairs)
    count = min(classes, max(0, size - 2)) + 2
    of = np.concatenate([[0, 1], 2 + np.arange(size - 2) % max(1, count - 2)])
    member = np.eye(count)[of]
    right, left = pairs @ member, pairs.T @ member
    table = member.T @ right
    total = pairs.sum(0)
    sums = total @ member

    order = 2 + np.argsort(-total[2:], kind="stable")
    for _ in range(passes):
        moved = 0
        for w in order:
            old, itself = of[w], pairs[w, w]
            row, column = right[w].copy(), left[w].copy()
            row[old] -= itself
            column[old] -= itself
            table[old] -= row
            table[:, old] -= column
            table[old, old] -= itself
            sums[old] -= total[w]
            gain = (weight(table + row) - weight(table)).sum(1) + (weight(table + column[:, None]) - weight(table)).sum(0)
            own = np.diag(table)
            gain += weight(own + row + column + itself) - weight(own + row) - weight(own + column) + weight(own)
            gain -= 2 * (weight(sums + total[w]) - weight(sums))
            new = int(np.argmax(gain[2:])) + 2
            table[new] += row
            table[:, new] += column
            table[new, new] += itself
            sums[new] += total[w]
            if new != old:
                of[w] = new
                moved += 1
                right[:, old] -= pairs[:, w]
                right[:, new] += pairs[:, w]
                left[:, old] -= pairs[w]
                left[:, new] += pairs[w]
        if not moved:
            break
    return of


def first_classes(texts: DataFrame, frequent: np.ndarray, of: np.ndarray) -> DataFrame:
    """Classes of each batch's words as ``class_rows`` wants them: those of the frequent words; the others wait in one class."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = of[symbols(np.frombuffer(row["words"], np.uint64), frequent)].astype(np.uint8)
                yield pa.RecordBatch.from_pylist([{"batch": row["batch"], "part": 0, "classes": found.tobytes(), "n": bytes(8 * len(found))}], schema)

    schema = pa.schema([("batch", pa.int64()), ("part", pa.int64()), ("classes", pa.binary()), ("n", pa.binary())])
    return texts.select("batch", "words").mapInArrow(run, CLASS_ROWS)


def with_classes(texts: DataFrame, classes: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Call ``run`` with each batch's row, and the class and training count of each of its words."""
    def both(batch: pa.Table, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        of = np.frombuffer(b"".join(parts.column("classes").to_pylist()), np.uint8)
        return run(batch.to_pylist()[0], of, np.frombuffer(b"".join(parts.column("n").to_pylist()), np.int64))

    return texts.groupBy("batch").cogroup(classes.groupBy("batch")).applyInArrow(both, schema)


def class_bigrams(texts: DataFrame, classes: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each other one in the training texts, and how many words seen once each class has."""
    def run(row, of, n):
        numbers = np.frombuffer(row["numbers"], "<u4")
        trains = np.repeat(~np.array(row["held_out"]), row["sizes"])
        now = of[numbers]
        pairs = np.insert(now[:-1], 0, END).astype(np.int32) * count + now
        once = now[trains & (n == 1)[numbers]]
        sums = np.concatenate([np.bincount(pairs[trains], minlength=count * count), np.bincount(once, minlength=count)])
        cells = np.flatnonzero(sums)
        return pa.table({"cell": cells, "n": sums[cells]})

    rows = with_classes(texts.select("batch", "held_out", "sizes", "numbers"), classes, run, "cell long, n long")
    cells = rows.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(count * count + count)
    table[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return table[: count * count].reshape(count, count), table[count * count :]


def neighbour_classes(texts: DataFrame, classes: DataFrame, count: int, parts: int) -> DataFrame:
    """For each batch and range of word hashes: the words, their classes, and how often each class stands before and after each word."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)

    def run(row, of, n):
        words, numbers = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["numbers"], "<u4")
        trains = np.repeat(~np.array(row["held_out"]), row["sizes"])
        now = of[numbers]
        bounds = np.array([0, *np.searchsorted(words, edges), len(words)])
        # A word's cells: the classes before it, then those after it. All words but the end token have a next one in their text.
        sides = []
        for shift, beside in ((0, np.insert(now[:-1], 0, END)), (count, np.append(now[1:], np.uint8(END)))):
            cells, sums = np.unique(numbers[trains].astype(np.int64) * (2 * count) + shift + beside[trains], return_counts=True)
            sides.append((cells, sums.astype("<u4"), np.searchsorted(cells, bounds * (2 * count))))
        out = []
        for part in np.flatnonzero(np.diff(bounds)).tolist():
            low, high = int(bounds[part]), int(bounds[part + 1])
            cells = [cells[at[part] : at[part + 1]] for cells, _, at in sides]
            sums = [sums[at[part] : at[part + 1]] for _, sums, at in sides]
            out.append({"batch": row["batch"], "part": part, "words": words[low:high].tobytes(), "classes": of[low:high].tobytes(),
                        "cells": (np.concatenate(cells) - low * 2 * count).astype("<u4").tobytes(), "sums": np.concatenate(sums).tobytes()})
        return pa.Table.from_pylist(out, schema)

    schema = pa.schema([("batch", pa.int64()), ("part", pa.int64()), ("words", pa.binary()), ("classes", pa.binary()),
                        ("cells", pa.binary()), ("sums", pa.binary())])
    return with_classes(texts.select("batch", "words", "held_out", "sizes", "numbers"), classes, run,
                        "batch long, part long, words binary, classes binary, cells binary, sums binary")


def best_classes(owner: np.ndarray, cells: np.ndarray, sums: np.ndarray, old: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Class that suits each word best. ``owner`` is the word of each cell, in order; words without cells were not seen in training."""
    count = len(pairs)
    beside, sizes = np.concatenate([pairs, pairs.T]), pairs.sum(0)
    new = np.full(len(old), OTHER, np.uint8)
    words, starts = np.unique(owner, return_index=True)
    starts = np.append(starts, len(owner))

    def gain(now, more, own):
        """What ``more`` adds in each class; in its own class, where it is counted already, what it added."""
        added = weight(now + more[:, None]) - weight(now)
        rows = np.arange(len(own))
        added[rows, own] = weight(now[rows, own]) - weight(np.maximum(now[rows, own] - more, 0))
        return added

    for a in range(0, len(words), 1000):
        some, at = words[a : a + 1000], starts[a : a + 1001]
        inside = slice(at[0], at[-1])
        n = np.add.reduceat(np.where(cells[inside] < count, sums[inside], 0), at[:-1] - at[0])
        gains = np.add.reduceat(gain(beside[cells[inside]], sums[inside], old[owner[inside]]), at[:-1] - at[0])
        gains -= 2 * gain(np.tile(sizes, (len(some), 1)), n, old[some])
        new[some] = np.argmax(gains[:, 2:], 1) + 2 if count > 2 else OTHER
    return new


def moved_words(neighbours: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Classes after all words have moved at once, with each word's count, for each batch."""
    width = 2 * len(pairs)

    def run(part: pa.Table) -> pa.Table:
        rows = part.to_pylist()
        own = [np.frombuffer(r["words"], np.uint64) for r in rows]
        words, place = np.unique(np.concatenate(own), return_inverse=True)
        places = np.split(place, np.cumsum([len(w) for w in own])[:-1])
        old = np.zeros(len(words), np.uint8)
        old[place] = np.frombuffer(b"".join(r["classes"] for r in rows), np.uint8)
        cells = [np.frombuffer(r["cells"], "<u4") for r in rows]
        cells, which = np.unique(np.concatenate([at[c // width] * width + c % width for at, c in zip(places, cells)]), return_inverse=True)
        sums = np.bincount(which, np.frombuffer(b"".join(r["sums"] for r in rows), "<u4"), len(cells))
        owner, cells = cells // width, cells % width
        new = best_classes(owner, cells, sums, old, pairs)
        new[words == END] = END
        n = np.bincount(owner, np.where(cells < len(pairs), sums, 0), len(words)).astype(np.int64)
        return pa.table({"batch": part.column("batch"), "part": part.column("part"), "classes": [new[at].tobytes() for at in places],
                         "n": [n[at].tobytes() for at in places]})

    return neighbours.groupBy("part").applyInArrow(run, CLASS_ROWS)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the texts that are not held out, and score all texts."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "class-model")
    texts = numbered_texts(docs, held_out, f"{folder}/texts")
    words = word_counts(texts, f"{folder}/counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").toArrow()
    frequent = np.sort(top.column("word").to_numpy().astype(np.int64).view(np.uint64))
    of = exchange(frequent_bigrams(texts, frequent))
    count = int(of.max()) + 1
    classes = first_classes(texts, frequent, of)
    pairs, once = class_bigrams(texts, classes, count)
    for turn in range(ROUNDS):
        neighbours = neighbour_classes(texts, classes, count, distinct // RANGE_WORDS + 16)
        moved_words(neighbours, pairs).write.option("compression", "zstd").parquet(f"{folder}/classes-{turn}")
        classes = spark.read.parquet(f"{folder}/classes-{turn}")
        pairs, once = class_bigrams(texts, classes, count)
    # Add one to every class, so that each can follow each.
    after = (pairs + 1) / (pairs + 1).sum(1, keepdims=True)
    # An unseen word may belong to any class, as the words seen once do.
    once[[END, OTHER]] = 0, 1
    sizes = pairs.sum(0) + once
    after[OTHER] = once @ after / once.sum()
    after[:, OTHER] = after @ (once / np.maximum(sizes, 1))

    def run(row, of, n):
        base = (n + 1) / (tokens + distinct + 1)
        emitted = np.where(of < 2, 1.0, n / np.maximum(sizes[of], 1))
        numbers = np.frombuffer(row["numbers"], "<u4")
        now = of[numbers]
        chance = after[np.insert(now[:-1], 0, END), now] * emitted[numbers]
        sizes_of = np.array(row["sizes"])
        starts = np.cumsum(sizes_of) - sizes_of
        own = base[numbers]
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": sizes_of,
            "n_known": np.add.reduceat((n > 0)[numbers].astype(np.int64), starts), "train_tokens": np.full(len(sizes_of), tokens),
            "base_score": np.add.reduceat(np.log10(own), starts),
            "score": np.add.reduceat(np.log10(MIXED * chance + (1 - MIXED) * own), starts)})

    return with_classes(texts.drop("words", "counts"), classes, run,
                        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, under a model of six sevenths of them and under plain word counts."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), held_out)

"""Remove passages that repeat across documents, compared paragraph by paragraph.

A paragraph is a line of at least ``least_words`` words, or neighbouring shorter lines that have as many together;
their borders depend on what the lines say, so that copies are cut alike. MinHash values of its five-word shingles
are cut into bands, as many as give near copies the wanted chance to agree in one. Paragraphs
that collide are verified with their exact Jaccard similarity, and links are followed to connected
components. The first paragraph of a component (smallest doc_id, then line) stays; the others go.
A passage that repeats inside a longer paragraph leaves the whole paragraphs unlike each other; such passages are
found by ``passages`` and go word by word.

Null and empty texts have no paragraphs. Rows with a null doc_id are left out of the result.
Repeated rows count as copies of each other with the same place, so one of their paragraphs stays
in each. Other columns are ignored.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.components import components
from wardline.llm.passages import repeated_runs
from wardline.llm.regions import mark_groups, near_links, probably_in
from wardline.llm.words import mix, run_hashes, set_key, text_slices, word_spans
from wardline.session import fresh_dir
from wardline.sources.tables import read_table

WORDS = 5
PERCENT = 80
LEAST_WORDS = 20
ROWS = 4
RECALL = 0.995
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def bands_for(percent: int, recall: float = RECALL, rows: int = ROWS) -> int:
    """Bands of ``rows`` values by which paragraphs of that similarity meet with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows))


def _factors(count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, count, dtype=np.uint64) | np.uint64(1)


def first_lines(rows: np.ndarray, sizes: np.ndarray, keys: np.ndarray, least_words: int) -> np.ndarray:
    """Where paragraphs begin among lines with words, given each line's text, number of words and hash.

    Borders between short lines are tried from the largest hash down, and go if the paragraph on either side is too short.
    """
    begins = np.ones(len(rows), bool)
    short = sizes < least_words
    borders = np.flatnonzero(short[1:] & short[:-1] & (rows[1:] == rows[:-1])) + 1
    words, first, last = sizes.tolist(), list(range(len(rows))), list(range(len(rows)))
    for i in borders[np.argsort(~keys[borders], kind="stable")].tolist():
        start, end = first[i - 1], last[i]
        if words[start] < least_words or words[i] < least_words:
            words[start] += words[i]
            first[end], last[start] = start, end
            begins[i] = False
    return np.flatnonzero(begins)


def paragraphs_of(texts: pa.Array, least_words: int):
    """Of each paragraph: its text's row, its first and last line, and the sizes and hashes of its shingle runs."""
    rows, lines, found = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        for line, words in enumerate((text or "").split("\n")):
            if words:
                rows.append(row)
                lines.append(line)
                found.append(words)
    hashes, starts, ends = word_spans(pa.array(found, pa.string()))
    full = np.flatnonzero(ends > starts)
    rows, lines, starts, ends = np.array(rows, np.int64)[full], np.array(lines, np.int64)[full], starts[full], ends[full]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    first = first_lines(rows, ends - starts, mix(sums[ends] - sums[starts]), least_words)
    last = np.append(first[1:], len(rows))[: len(first)] - 1
    starts, ends = starts[first], ends[last]
    kept = np.flatnonzero(ends - starts >= least_words)
    grams, at = run_hashes(hashes, starts, ends, WORDS)
    low = np.searchsorted(at, starts[kept])
    high = np.searchsorted(at, ends[kept] - WORDS, side="right")
    return rows[first[kept]], lines[first[kept]], lines[last[kept]], grams, low, high


def marked_paragraphs(docs: DataFrame, least_words: int, bands: int) -> DataFrame:
    """doc_id, first and last line, key and the marks of each band of each paragraph; equal shingle sets have equal keys.

    Of copies met together only one has marks; the others' are null.
    """
    factors = _factors(bands * ROWS)

    def run(batches):
        for part in text_slices(batches):
            rows, lines, last, grams, low, high = paragraphs_of(part.column("text"), least_words)
            keys = np.array([set_key(np.unique(grams[a:b])) for a, b in zip(low.tolist(), high.tolist())], np.int64)
            one = np.sort(np.unique(keys, return_index=True)[1])
            marks = np.empty((len(one), bands), np.uint64)
            if len(one):
                bounds = np.column_stack([low[one], high[one]]).ravel()
                grams = np.append(grams, np.uint64(0))
                for band in range(bands):
                    mark = np.full(len(one), band, np.uint64)
                    for factor in factors[band * ROWS : (band + 1) * ROWS]:
                        mark = mix(mark + np.minimum.reduceat(grams * factor, bounds)[::2])
                    marks[:, band] = mark
            marked = np.isin(np.arange(len(keys)), one)
            ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(marked)]) * bands
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows)), pa.array(lines), pa.array(last), pa.array(keys),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(marks.ravel().view(np.int64)), mask=pa.array(~marked))],
                ["doc_id", "line", "last", "key", "marks"])

    return docs.mapInArrow(run, "doc_id long, line long, last long, key long, marks array<long>")


def chosen_paragraphs(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """region and text of the paragraphs at (doc_id, line, last); rows of a repeated doc_id may lack the line."""
    lines = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("line", "last", "region")).alias("wanted"))

    def run(batches):
        for part in text_slices(batches):
            out = []
            for row in part.to_pylist():
                lines = (row["text"] or "").split("\n")
                out += [{"region": w["region"], "text": "\n".join(lines[w["line"] : w["last"] + 1])} for w in row["wanted"] if w["line"] < len(lines)]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("region", pa.int64()), ("text", pa.string())]))

    return probably_in(docs, chosen, "doc_id").join(lines, "doc_id").select("text", "wanted").mapInArrow(run, "region long, text string")


def repeated_paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id and line of each line to remove, with the doc_id and first line of the paragraph that stays."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    folder = f"{fresh_dir(docs.sparkSession, 'paragraphs')}/keys"
    marked_paragraphs(docs, least_words, bands_for(percent)).write.parquet(folder)
    marked = docs.sparkSession.read.parquet(folder)
    keys = marked.drop("marks")
    first = keys.groupBy("key").agg(F.min(F.struct("doc_id", "line", "last")).alias("first"),
                                    F.max(F.struct("doc_id", "line", "last")).alias("final"))
    groups = mark_groups(marked.select(F.explode("marks").alias("mark"), "key"))
    chosen = groups.join(first, "key").select("first.doc_id", "first.line", "first.last", "key", "region")
    joined = components(near_links(chosen, lambda some: chosen_paragraphs(docs, some), WORDS, percent))
    sets = first.join(joined, F.col("key") == F.col("node"), "left").where("component IS NOT NULL OR first != final")
    sets = sets.select("key", "first", F.coalesce("component", "key").alias("joined"))
    stays = sets.groupBy("joined").agg(F.min("first").alias("stays"))
    return (keys.join(sets.select("key", "joined").join(stays, "joined"), "key")
            .where(F.struct("doc_id", "line", "last") != F.col("stays"))
            .select("doc_id", F.explode(F.sequence("line", "last")).alias("line"), F.col("stays.doc_id").alias("kept_doc_id"), F.col("stays.line").alias("kept_line")))


def all_repeats(docs: DataFrame) -> DataFrame:
    """Repeated paragraphs, a row for each line, and repeated runs of words, a row each with first_word and last_word.

    The columns of the other kind are null. A word may be in both.
    """
    return repeated_paragraphs(docs).unionByName(repeated_runs(docs), allowMissingColumns=True)


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """doc_id and text of the documents that lose lines or words, without them."""
    gone = repeats.groupBy("doc_id").agg(F.collect_set("line").alias("gone"), F.collect_set(F.when(
        F.col("first_word").isNotNull(), F.struct("first_word", "last_word"))).alias("runs"))

    def left(text: str, gone: set[int], runs: list[dict]) -> str:
        words = [m.span() for m in WORD.finditer(text)] if runs else []
        cut = bytearray(len(text))
        for run in runs:
            # Rows of a repeated doc_id may be shorter.
            for start, end in words[run["first_word"] : run["last_word"] + 1]:
                cut[start:end] = b"\1" * (end - start)
        lines, at = [], 0
        for i, line in enumerate(text.split("\n")):
            marks = cut[at : at + len(line)]
            at += len(line) + 1
            if i in gone:
                continue
            kept = "".join(c for c, mark in zip(line, marks) if not mark) if any(marks) else line
            if kept == line or kept.strip():
                lines.append(kept if kept == line else " ".join(kept.split()))
        return "\n".join(lines)

    def run(batches):
        for part in text_slices(batches):
            texts = [row["text"] and left(row["text"], set(row["gone"]), row["runs"]) for row in part.to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return docs.select("doc_id", "text").join(gone, "doc_id").mapInArrow(run, "doc_id long, text string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every line and run of words that repeats an earlier document's, with the place where it stays."""
    return all_repeats(read_table(spark, root, "documents"))

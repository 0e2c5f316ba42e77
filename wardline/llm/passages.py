"""Find passages of earlier documents inside longer texts, wherever they begin and end.

Every run of ``PIECE`` words has a hash. Of each ``GUARANTEE - PIECE + 1`` neighbouring runs the one with the smallest
hash is a piece, so that equal passages choose equal pieces whatever stands around them. A passage of ``GUARANTEE`` words
that stood earlier is therefore always found; one of ``PIECE`` words or more may be; a shorter one never is. The first
copy of a piece (smallest doc_id, then place) stays, and so do its repeats inside the same document. Neighbouring pieces
found again form one run; up to ``GUARANTEE - PIECE`` words of the passage may be left at either end of it.

Null, empty and shorter texts have no pieces. Rows with a null doc_id are left out. Very long texts are hashed whole.
Repeated rows with one doc_id are one document here. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.hot_keys import join_first_places
from wardline.llm.words import run_hashes, text_slices, word_spans
from wardline.session import fresh_dir

PIECE = 36
GUARANTEE = 50


def smallest_of_windows(values: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest value, the last of equals, of every ``width`` neighbours with one owner."""
    count = len(values) - width + 1
    if count < 1:
        return np.zeros(0, np.int64)
    best, span = np.arange(len(values)), 1
    while span < width:
        # Two windows that together cover the wider one.
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] <= values[left], right, left)
        span += step
    return np.unique(best[owners[:count] == owners[width - 1 :]])


def piece_places(docs: DataFrame) -> DataFrame:
    """key, doc_id and number of the first word of each piece."""
    def run(batches):
        for part in text_slices(batches):
            hashes, starts, ends = word_spans(part.column("text"))
            grams, at = run_hashes(hashes, starts, ends, PIECE)
            rows = np.repeat(np.arange(len(starts)), ends - starts)[at]
            chosen = smallest_of_windows(grams, rows, GUARANTEE - PIECE + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[chosen].view(np.int64)), part.column("doc_id").take(pa.array(rows[chosen])),
                 pa.array(at[chosen] - starts[rows[chosen]])], ["key", "doc_id", "word"])

    return docs.mapInArrow(run, "key long, doc_id long, word long")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """doc_id, first_word and last_word of each run that stood earlier, with the place where it stays."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    folder = f"{fresh_dir(docs.sparkSession, 'passages')}/pieces"
    piece_places(docs).write.parquet(folder)
    places = docs.sparkSession.read.parquet(folder)
    again = join_first_places(places, "key", ["doc_id", "word"]).where("doc_id != first.doc_id")
    here = Window.partitionBy("doc_id").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(here) + PIECE, F.lit(True))
    return (again.withColumn("run", F.sum(begins.cast("long")).over(here)).groupBy("doc_id", "run")
            .agg(F.min("word").alias("first_word"), (F.max("word") + PIECE - 1).alias("last_word"),
                 F.min_by("first", "word").alias("first"))
            .select("doc_id", "first_word", "last_word", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.word").alias("kept_word")))

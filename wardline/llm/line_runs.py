"""Delete runs of lines that repeat an earlier run, in the same document or another.

Lines are compared by their hash without outer white space; blank lines do not count. A run is two lines
or more, or one line of at least ``LONG_LINE`` words. Every pair of neighbouring lines and every long line is
joined to the first place where it stands, and goes if that is an earlier one. The pairs of a run overlap, so
a run goes as a whole, also when its parts first stood in different documents. One copy of each line stays.

Everything is a DataFrame expression: no row leaves the JVM. The rows of a pair are combined before they
are shuffled, and only hashes travel until the lines to delete are known.

Null texts and texts without words stay as they are. Rows with a null doc_id
stay as they are. Repeated rows with one doc_id are one document here. Other columns are kept by
``without_repeated_lines`` and ignored elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import read_table

LONG_LINE = 50


def line_hashes(docs: DataFrame) -> DataFrame:
    """doc_id and, for each line with words in order, its number, its hash and whether it is long."""
    lines = F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(line, r"\s+", " ")).alias("words")))
    full = F.filter(lines, lambda x: x["words"] != "")
    spaces = lambda words: F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.transform(full, lambda x: F.struct(x["line"].alias("line"), F.xxhash64(x["words"]).alias("hash"),
                                             (spaces(x["words"]) >= LONG_LINE - 1).alias("long"))).alias("lines"))


def marks(lines: DataFrame) -> DataFrame:
    """mark (hash), doc_id, line and last line of each pair of neighbouring lines and each long line."""
    count = F.greatest(F.size("lines") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("lines", F.lit(1), count), F.slice("lines", F.lit(2), count), lambda a, b: F.struct(
        F.xxhash64(a["hash"], b["hash"]).alias("mark"), a["line"].alias("line"), b["line"].alias("last")))
    long = F.transform(F.filter("lines", lambda x: x["long"]), lambda x: F.struct(
        x["hash"].alias("mark"), x["line"].alias("line"), x["line"].alias("last")))
    return lines.select("doc_id", F.explode(F.concat(pairs, long)).alias("m")).select("m.mark", "doc_id", "m.line", "m.last")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and gone: the numbers of the lines that repeat an earlier run."""
    placed = marks(line_hashes(docs))
    place = F.struct("doc_id", "line", "last")
    first = placed.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("final")).where("first != final").drop("final")
    # Inside one document, a run must not delete the lines it repeats.
    later = placed.join(first, "mark").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("line") > F.col("first.last")))
    return later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.array("line", "last")))).alias("gone"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; those of which no words are left go. All columns are kept."""
    gone = repeated_lines(docs).select(F.struct(F.col("doc_id").alias("id"), "gone").alias("cut"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    both = whole.join(gone, F.col("row.doc_id") == F.col("cut.id"), "left").select("row", "cut.gone", F.split("row.text", "\n", -1).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    left = both.select("row", "gone", text.alias("left")).where(F.col("gone").isNull() | F.col("left").rlike(r"\S"))
    return left.select(*[(F.col("left") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document that lost lines to an earlier one: the line numbers, and how many."""
    return repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", F.sort_array("gone").alias("removed_lines"), F.size("gone").cast("long").alias("n_removed"))

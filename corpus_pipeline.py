"""Prepare a text corpus for training: select, deduplicate, decontaminate and encode documents.

Each stage takes (spark, docs, root) and works on all documents that the stage before kept. ``root`` is the
folder of the input tables; labels and benchmark items come from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import jaccard_join, line_runs, pieces, quality, tiling
from wardline.session import fresh_dir
from wardline.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality model, fitted on the labelled ones, grades as good and not toxic."""
    return quality.select_documents(docs, quality.train(docs, read_table(spark, root, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete runs of lines that repeat an earlier document's; documents left without words go."""
    kept = line_runs.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 percent the same."""
    return jaccard_join.one_of_each_group(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return tiling.without_benchmark(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """doc_id, n_tokens, ids and the text decoded from them."""
    return pieces.encode_and_decode(docs, pieces.read_model()).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs

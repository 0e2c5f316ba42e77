"""Token ids of a corpus in compact files, and back.

Ids are written with one canonical Huffman code of limited length, built from the ids' counts over
the whole corpus. Documents lie in ascending doc_id order, in blocks that decode on their own. A
block notes the bit offset of every 256th id, so a reader decodes from all these places at once
with one table look-up per id. Blocks are rows of a Parquet table, which any storage that Spark
reaches can hold and whose commit survives lost executors.

Each document ends with an end id, so an empty or null text has one id. Documents with a null
doc_id come first. Repeated rows are written row by row. Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.words import WordCache, text_slices
from wardline.session import fresh_dir
from wardline.sources.tables import read_table

STEP = 256
BLOCK_IDS = 1 << 18
ID = np.dtype("<u2")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Words end at white space, and letters also before a sign that the vocabulary never joins to them.
_WORDS = re.compile(f"[{_LETTERS}]++(?![^ \n!-&(-,.:;?|])|[^ \n]+")
BLOCKS = ("file int, start long, doc_ids array<long>, sizes array<long>, bits binary, "
          "offsets binary")


@lru_cache(1)
def _word_ids(tokenizer: str) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    model, letters = whole.model, re.compile(f"[{_LETTERS}]+").fullmatch
    # The model sees bytes as letters; plain letters need no other preparation.
    spelt = {ord(c): whole.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}

    def ids(word: str) -> bytes:
        found = ([t.id for t in model.tokenize(word.lower().translate(spelt))] if letters(word)
                 else whole.encode(word, add_special_tokens=False).ids)
        return np.array(found, "<u4").tobytes()

    return WordCache(ids)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file; by default the word-end vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_ids(texts: list[str | None], tokenizer: str, end_id: int) -> list[np.ndarray]:
    """Ids of each text with the end id; the vocabulary drops white space, so words encode alone."""
    cache, end, words = _word_ids(tokenizer), np.uint32(end_id).tobytes(), _WORDS.findall
    return [np.frombuffer(b"".join(map(cache.__getitem__, words(t or ""))) + end, "<u4") for t in texts]


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Code length of each id by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = counts[used].astype(np.float64)
    levels, items = [], leaves
    single = np.ones(len(leaves), bool)
    for _ in range(longest):
        levels.append(single)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        items, single = both[order], order < len(leaves)
    take = 2 * len(leaves) - 2
    for single in reversed(levels):
        chosen = int(single[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """Canonical code for ids: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        self.longest = int(lengths.max(initial=1))
        room = 1 << (self.longest - lengths[used])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[used] = (np.cumsum(room) - room) >> (self.longest - lengths[used])
        self.table = np.zeros(1 << self.longest, np.uint32)
        self.table[: room.sum()] = np.repeat(used, room)

    def write(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The ids' bits, and the bit offset of every STEP-th id."""
        sizes = self.lengths[ids]
        at = np.cumsum(sizes) - sizes
        value = self.codes[ids] << (32 - sizes - (at & 7))
        total = int(at[-1] + sizes[-1]) if len(ids) else 0
        out = np.zeros(total // 8 + 5)
        for i in range(4):
            out += np.bincount((at >> 3) + i, value >> (24 - 8 * i) & 255, len(out))
        return out[: -(-total // 8)].astype(np.uint8).tobytes(), at[::STEP].astype("<u4").tobytes()

    def read(self, bits: bytes, offsets: bytes, count: int) -> np.ndarray:
        """The ids, decoded from all offsets side by side."""
        data = np.frombuffer(bits + bytes(STEP * 4 + 4), np.uint8).astype(np.int64)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        out = np.empty((STEP, len(at)), np.uint32)
        last, mask = len(words) - 1, (1 << self.longest) - 1
        for i in range(STEP):
            seen = words[np.minimum(at >> 3, last)] >> (32 - self.longest - (at & 7)) & mask
            out[i] = self.table[seen]
            at += self.lengths[out[i]]
        return out.T.reshape(-1)[:count]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write doc_id and ids of every text to ``folder``, so that texts are tokenized once."""
    def run(batches):
        for part in text_slices(batches):
            ids = token_ids(part.column("text").to_pylist(), tokenizer, end_id)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x.astype(ID).tobytes() for x in ids], pa.binary())],
                ["doc_id", "ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(run, "doc_id long, ids binary").write.option("compression", "zstd").parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def corpus_code(tokens: DataFrame, longest: int = 16) -> Code:
    """The code for the ids of all texts, from their counts over the whole corpus."""
    def count(batches):
        seen = np.zeros(1 << 16, np.int64)
        for part in text_slices(batches, "ids"):
            seen += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), ID), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    # One row per id of the vocabulary, so what the driver gets does not grow with the corpus.
    rows = (tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id")
            .agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << 16, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return Code(code_lengths(counts, longest))


def write_ids(tokens: DataFrame, code: Code, folder: str) -> None:
    """Write the ids to ``folder`` in ascending doc_id order, as blocks of code bits."""
    def pack(batches):
        file, start, waiting = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, np.ndarray]] = []

        def block():
            bits, offsets = code.write(np.concatenate([x for _, x in held]))
            return pa.RecordBatch.from_pylist([{
                "file": file, "start": start, "doc_ids": [d for d, _ in held],
                "sizes": [len(x) for _, x in held], "bits": bits, "offsets": offsets}], schema)

        for part in text_slices(batches, "ids"):
            for row in part.to_pylist():
                held.append((row["doc_id"], np.frombuffer(row["ids"], ID)))
                waiting += len(held[-1][1])
                if waiting >= BLOCK_IDS:
                    yield block()
                    start, waiting = start + waiting, 0
                    held.clear()
        if held:
            yield block()

    schema = pa.schema([("file", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("offsets", pa.binary())])
    files = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (tokens.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(folder))


def read_ids(spark: SparkSession, folder: str, code: Code) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian 32-bit integers)."""
    def unpack(batches):
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                ids = code.read(row["bits"], row["offsets"], int(ends[-1])).astype("<u4")
                texts = [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(texts), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - sizes + row["start"]), pa.array(texts, pa.binary())],
                    ["file", "doc_id", "start", "ids"])

    blocks = spark.read.parquet(folder)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    # The ids in all files before each. One row per file, whose number the session sets, so it can go to every task.
    files = (blocks.groupBy("file").agg(F.sum(total).alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (blocks.mapInArrow(unpack, "file int, doc_id long, start long, ids binary").join(F.broadcast(files), "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def id_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to files, read them back, and give their place, number and CRC-32."""
    folder = fresh_dir(spark, "token-ids")
    tokens = tokenize(read_table(spark, root, "documents"), read_tokenizer(), 2, f"{folder}/plain")
    code = corpus_code(tokens)
    write_ids(tokens, code, f"{folder}/packed")
    return read_ids(spark, f"{folder}/packed", code).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))

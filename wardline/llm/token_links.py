"""How two tokenizers cut the same texts: which of their tokens cover common bytes, and how often corpus-wide.

Every text is encoded by a byte-level BPE (side A) and a SentencePiece model (side B). Both cut the same bytes,
so each stretch between two neighbouring token ends, of either side, is the overlap of exactly one A and one B
token: one link. Places where tokens of both sides end divide the text into groups.

The number of documents that hold a pair of ids linked is counted outside memory. Tasks pack the distinct pairs
of a block of texts, with their document counts, into sorted zstd runs, one for each radix of the A id. All
runs of a radix are then merged through a heap in the order of A ids, which sums each pair's documents and gives
the highest count of each A id as soon as its last pair has passed. The sums stream back to the blocks in the
runs' own order, where the kept links turn them into figures for each document. Only pairs travel, never texts,
and a frequent token adds one entry a block however many documents hold it.

Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no tokens: their figures
are 0 and their digest is empty. Texts are encoded whole, whatever their length. Repeated rows count as
documents of their own; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.pieces import MARK, read_model
from wardline.llm.runs import pack, unpack
from wardline.llm.words import text_slices
from wardline.session import fresh_dir
from wardline.sources.tables import read_table

BLOCK_BYTES = 4 << 20
# How the byte-level BPE cuts texts into words, as published with its ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """The rank file of side A; by default the 50k one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TokenizerPair:
    """Both tokenizers, with the bytes and decimal digits of their ids."""

    def __init__(self, ranks: bytes, model: bytes):
        import sentencepiece
        import tiktoken

        of_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.left = tiktoken.Encoding("side_a", pat_str=PATTERN, mergeable_ranks=of_bytes, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.right.id_to_piece(list(range(self.right.get_piece_size())))
        self.left_bytes = [b""] * (max(of_bytes.values()) + 1)
        for token, rank in of_bytes.items():
            self.left_bytes[rank] = token
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace(MARK, " ").encode()
                            for i, p in enumerate(pieces)]
        self.left_sizes = np.array([len(t) for t in self.left_bytes])
        self.right_sizes = np.array([len(t) for t in self.right_bytes])
        largest = max(len(self.left_bytes), len(self.right_bytes))
        self.digits = np.array([str(i) for i in range(largest)], f"S{len(str(largest))}")
        self.digits = self.digits.view(np.uint8).reshape(largest, -1)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text; none where the tokens' bytes aren't those of the text behind a space."""
        found = []
        for text, right in zip(texts, self.right.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            left = self.left.encode_ordinary(" " + text) if text else []
            same = text and whole == b"".join(map(self.left_bytes.__getitem__, left)) == b"".join(map(self.right_bytes.__getitem__, right))
            found.append((np.array(left if same else [], np.int64), np.array(right if same else [], np.int64)))
        return found


class BlockLinks:
    """Tokens, groups and links of a block of texts, all in one row of bytes."""

    def __init__(self, pair: TokenizerPair, texts: list[str]):
        encoded = pair.encode(texts)
        self.n_left = np.array([len(a) for a, _ in encoded])
        self.n_right = np.array([len(b) for _, b in encoded])
        self.left = np.concatenate([a for a, _ in encoded])
        self.right = np.concatenate([b for _, b in encoded])
        left_ends, right_ends = np.cumsum(pair.left_sizes[self.left]), np.cumsum(pair.right_sizes[self.right])
        size = int(left_ends[-1]) + 1 if len(left_ends) else 1
        ends_left, ends_right = np.zeros(size, bool), np.zeros(size, bool)
        ends_left[left_ends] = ends_right[right_ends] = True
        both = ends_left & ends_right
        # How many tokens or groups end up to each byte.
        left_done, right_done, groups_done = (np.cumsum(e, dtype=np.int32) for e in (ends_left, ends_right, both))
        cuts = np.flatnonzero(ends_left | ends_right)
        self.link_left = left_done[cuts] - ends_left[cuts]
        self.link_right = right_done[cuts] - ends_right[cuts]
        self.link_text = np.repeat(np.arange(len(texts)), self.n_left)[self.link_left]
        self.n_links = np.bincount(self.link_text, minlength=len(texts))
        self.n_groups = self.n_left + self.n_right - self.n_links
        self.digests = self._digests(pair, left_ends, right_ends, left_done, right_done, groups_done, both)

    def _digests(self, pair, left_ends, right_ends, left_done, right_done, groups_done, both) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        borders = np.flatnonzero(both)
        right_before = np.concatenate([[0], right_done[borders]])
        # Tokens in writing order: the A tokens of a group, then its B tokens.
        left_place = np.arange(len(self.left)) + right_before[groups_done[left_ends] - both[left_ends]]
        right_place = np.arange(len(self.right)) + left_done[borders][groups_done[right_ends] - both[right_ends]]
        written = np.zeros((len(self.left) + len(self.right), pair.digits.shape[1] + 1), np.uint8)
        written[left_place, :-1] = pair.digits[self.left]
        written[left_place, -1] = np.where(both[left_ends], ord("|"), ord(","))
        written[right_place, :-1] = pair.digits[self.right]
        written[right_place, -1] = np.where(both[right_ends], ord(";"), ord(","))
        used = written > 0
        sizes = np.concatenate([[0], np.cumsum(used.sum(1))])
        line = memoryview(written[used].tobytes())
        tokens = np.concatenate([[0], np.cumsum(self.n_left + self.n_right)])
        bounds = sizes[tokens].tolist()
        return [hashlib.sha256(line[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(bounds, bounds[1:])]

    def runs(self, pair: TokenizerPair, radixes: int) -> tuple[list[tuple[int, bytes]], bytes]:
        """A run of pairs with their document counts for each radix, and the links behind the pairs in that order."""
        left, right = self.left[self.link_left], self.right[self.link_right]
        across, down = len(pair.right_bytes), len(pair.left_bytes) // radixes + 1
        keys = ((left % radixes) * down + left // radixes) * across + right
        texts = len(self.n_left)
        held, times = np.unique(keys * texts + self.link_text, return_counts=True)
        keys, text = held // texts, held % texts
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        documents = np.diff(first, append=len(keys))
        pairs = keys[first]
        radix = pairs // (across * down)
        a_ids, b_ids = pairs // across % down * radixes + radix, pairs % across
        edges = np.searchsorted(radix, np.arange(radixes + 1)).tolist()
        runs = [(r, pack(a_ids[i:j], b_ids[i:j], documents[i:j])) for r, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
        return runs, pack(np.repeat(np.arange(len(pairs)), documents), text, times)


@lru_cache(1)
def _pair(ranks: bytes, model: bytes) -> TokenizerPair:
    return TokenizerPair(ranks, model)


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Merge sorted runs of pairs; for each run, once all its pairs have passed, its number and for each of its
    pairs the documents of all runs and whether no pair of the same A id has more."""
    opened = [unpack(run, 3) for run in runs]
    starts = [np.flatnonzero(np.diff(a_ids, prepend=-1)).tolist() + [len(a_ids)] for a_ids, _, _ in opened]
    totals = [np.empty(len(a_ids), np.int64) for a_ids, _, _ in opened]
    highest = [np.empty(len(a_ids), bool) for a_ids, _, _ in opened]
    heap = [(int(a_ids[0]), run, 0) for run, (a_ids, _, _) in enumerate(opened)]
    heapq.heapify(heap)
    while heap:
        a_id, parts = heap[0][0], []
        while heap and heap[0][0] == a_id:
            _, run, step = heap[0]
            start, stop = starts[run][step : step + 2]
            parts.append((run, start, stop))
            if stop < len(totals[run]):
                heapq.heapreplace(heap, (int(opened[run][0, stop]), run, step + 1))
            else:
                heapq.heappop(heap)
        b_ids, place = np.unique(np.concatenate([opened[run][1, i:j] for run, i, j in parts]), return_inverse=True)
        documents = np.zeros(len(b_ids), np.int64)
        np.add.at(documents, place, np.concatenate([opened[run][2, i:j] for run, i, j in parts]))
        passed, most, at = documents[place], documents.max(), 0
        for run, i, j in parts:
            totals[run][i:j] = passed[at : at + j - i]
            highest[run][i:j] = totals[run][i:j] == most
            at += j - i
            if j == len(totals[run]):
                yield run, totals[run], highest[run]
                opened[run] = totals[run] = highest[run] = np.empty((3, 0), np.int64)


def _blocks(docs: DataFrame, ranks: bytes, model: bytes, radixes: int) -> DataFrame:
    """Rows of two kinds for each block of texts: its runs by radix, and one row with its documents and links."""
    kind = docs.schema["doc_id"].dataType
    figures = pa.struct([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                         ("groups_sha256", pa.string())])

    def run(batches):
        pair, task = _pair(ranks, model), TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches, limit=BLOCK_BYTES)):
            found = BlockLinks(pair, pc.fill_null(part.column("text"), "").to_pylist())
            runs, links = found.runs(pair, radixes)
            ids = part.column("doc_id")
            rows = pa.StructArray.from_arrays([pa.array(c) for c in (found.n_left, found.n_right, found.n_groups, found.n_links)]
                                              + [pa.array(found.digests, pa.string())], fields=list(figures))
            radix = pa.array([r for r, _ in runs] + [None], pa.int32())
            empty = [0] * (len(runs) + 1) + [len(ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + number] * len(radix)), radix, pa.array([r for _, r in runs] + [None], pa.binary()),
                 pa.array([None] * len(runs) + [links], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(empty, pa.int32()), ids), pa.ListArray.from_arrays(pa.array(empty, pa.int32()), rows)],
                ["block", "radix", "run", "links", "ids", "figures"])

    return docs.mapInArrow(run, f"block long, radix int, run binary, links binary, ids array<{kind.simpleString()}>, figures "
                                "array<struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>")


def _merged(group: pa.Table) -> pa.Table:
    """Merge the runs of one radix; a row for each run with its pairs' totals."""
    blocks, radix = group.column("block").to_pylist(), group.column("radix")[0].as_py()
    rows = [(blocks[run], radix, pack(totals, highest)) for run, totals, highest in merge_runs(group.column("run").to_pylist())]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))], ["block", "radix", "totals"])


def _with_totals(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    """The documents of one block, with the counts of their links."""
    ids = blocks.column("ids").combine_chunks().flatten()
    figures = blocks.column("figures").combine_chunks().flatten()
    best, total = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    if len(totals):
        parts = totals.sort_by("radix").column("totals").to_pylist()
        documents, highest = np.concatenate([unpack(p, 2) for p in parts], 1)
        pair, text, times = unpack(blocks.column("links")[0].as_py(), 3)
        np.add.at(total, text, documents[pair] * times)
        np.add.at(best, text, highest[pair] * times)
    n_a, n_b, n_groups, n_links, digest = figures.flatten()
    return pa.table([ids, n_a, n_b, n_groups, n_links, pa.array(best), pa.array(total), digest],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Tokens, groups and links of each text; n_best counts the links whose pair is in more documents than any
    other pair of its A id (or as many), count_sum adds up the documents of every link's pair."""
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    folder = fresh_dir(spark, "token-links")
    radixes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _blocks(docs, ranks, model, radixes).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    totals = (blocks.where(F.col("radix").isNotNull()).select("block", "radix", "run")
              .groupBy("radix").applyInArrow(_merged, "block long, radix int, totals binary"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (blocks.where(F.col("radix").isNull()).select("block", "links", "ids", "figures").groupBy("block")
            .cogroup(totals.groupBy("block"))
            .applyInArrow(_with_totals, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                        "count_sum long, groups_sha256 string"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the 50k byte-level BPE with the 32k SentencePiece model over every document."""
    return align(read_table(spark, root, "documents"), read_ranks(), read_model())

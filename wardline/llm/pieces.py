"""SentencePiece encoding and decoding of whole document texts.

A merge-type vocabulary has exactly one right encoding of a text, and every prefix of it is the
right encoding of that prefix. The encoder walks along the longest pieces an Aho-Corasick
automaton finds, accepts a piece only if undoing the merges on both sides of the joint shows
that no merge would have crossed it, and steps back to a shorter piece where nothing fits;
positions that failed once are marked and never tried again, so the work stays linear.

Null and empty texts have no pieces, only the begin and end ids. Repeated rows are encoded row by
row. Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import WordCache, text_slices
from wardline.sources.tables import read_table

MARK = "▁"
KEPT_JOINTS = 100_000
KEPT_WORDS = 200_000


class PieceEncoder:
    """Encoder for one SentencePiece model of merge type."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = library.id_to_piece(list(range(size)))
        scores = library.get_score(list(range(size)))
        special = [library.is_control(i) or library.is_unknown(i) for i in range(size)]
        of_byte = {int(p[3:5], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        self.begin, self.end = library.bos_id(), library.eos_id()
        plain = {p: i for i, p in enumerate(pieces) if not special[i] and not library.is_byte(i)}
        if len(of_byte) != 256 or any(re.search(f"[^{MARK}]{MARK}|\n", p) for p in plain):
            raise ValueError("the model needs byte pieces, and space marks only at the start of a piece")
        self.ids = plain
        self.byte_ids = [of_byte[b] for b in range(256)]
        # Runs of marks merge last and from the left, so the longest run comes first.
        self.runs = sorted((p for p in plain if not p.strip(MARK)), key=len, reverse=True)
        self.rank: dict[str, int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        merged = [p for p in plain if len(p) > 1 and p.strip(MARK)]
        for piece in plain:
            if len(piece) == 1:
                self.automaton.add_word(piece, piece)
        for place, piece in enumerate(sorted(merged, key=lambda p: -scores[plain[p]])):
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if all(len(x) == 1 or x in self.rank for x in (left, right)) and self.fits(left, right):
                    self.halves[piece] = (left, right)
                    self.rank[piece] = place
                    self.automaton.add_word(piece, piece)
                    break
        self.automaton.make_automaton()
        self.joint = lru_cache(KEPT_JOINTS)(self.fits)
        self.words = WordCache(self.word_ids, KEPT_WORDS)
        # Signs that stand behind a letter or digit in no piece: words end before them.
        behind = {b for p in plain for a, b in zip(p, p[1:]) if a.isalnum()}
        signs = re.escape("".join(x for x in string.punctuation if x not in behind)) or "\n"
        self.cut = re.compile(f"{MARK}*[^\\W_]+(?=[{signs}])|{MARK}*[^{MARK}\n]+|{MARK}+|\n").findall

    def fits(self, left: str, right: str) -> bool:
        """Whether merging leaves these two neighbours apart, seen by undoing their merges in turn."""
        rank = self.rank
        before = after = len(self.ids)
        while True:
            across = rank.get(left + right)
            if across is not None and across < before and across <= after:
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a > b:
                before, left = a, self.halves[left][1]
            elif b >= 0:
                after, right = b, self.halves[right][0]
            else:
                return True

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character that is no piece stays alone."""
        options: list[list[tuple[int, str]]] = [[] if c in self.ids else [(i, c)] for i, c in enumerate(word)]
        for found in self.automaton.iter(word):
            options[found[0] - len(found[1]) + 1].append(found)
        failed = bytearray(len(word))
        path: list[str] = []
        joint, left, at = self.joint, "", 0
        while at < len(word):
            here = options[at]  # the longest piece is last; each is tried once
            while here:
                last, piece = here.pop()
                if not failed[last] and (not left or joint(left, piece)):
                    path.append(piece)
                    left, at = piece, last + 1
                    break
            else:
                failed[at - 1] = 1
                at -= len(path.pop())
                left = path[-1] if path else ""
        return path

    def word_ids(self, word: str) -> bytes:
        """Ids of a run of marks with the word behind it, as little-endian 32-bit integers."""
        body = word.lstrip(MARK)
        marks = len(word) - len(body)
        found = self.split(MARK + body if marks else body) if body else []
        if found and marks:
            marks -= 1
            if found[0] == MARK:
                found, marks = found[1:], marks + 1
        lead = []
        for run in self.runs:
            while marks >= len(run):
                lead.append(run)
                marks -= len(run)
        ids: list[int] = []
        for piece in lead + found:
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.byte_ids[b] for b in piece.encode()])
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Begin id, the text's ids and end id, as little-endian 32-bit integers."""
        marked = MARK + text.replace(" ", MARK) if text else ""
        body = b"".join(map(self.words.__getitem__, self.cut(marked)))
        return np.uint32(self.begin).tobytes() + body + np.uint32(self.end).tobytes()


class PieceDecoder:
    """Decoder for one SentencePiece model."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.surface = [b"" if library.is_control(i) or library.is_unknown(i) else bytes([int(p[3:5], 16)]) if library.is_byte(i)
                        else p.replace(MARK, " ").encode() for i, p in enumerate(library.id_to_piece(list(range(library.get_piece_size()))))]

    def decode(self, ids: bytes) -> str:
        """The text of ids; begin, end and the mark before the first word leave no trace."""
        text = b"".join(map(self.surface.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(1)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the 32k model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids: the encoded text as little-endian 32-bit integers."""
    def run(batches):
        encoder = _encoder(model)
        for part in text_slices(batches):
            ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and text: the decoded ids."""
    def run(batches):
        decoder = _decoder(model)
        for part in text_slices(batches, "ids", 2 << 20):
            texts = [decoder.decode(i or b"") for i in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    encoded = encoded.select("doc_id", "ids")
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(run, f"doc_id {kind}, ids binary, text string")


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and the text decoded from them, in one pass."""
    def run(batches):
        encoder, decoder = _encoder(model), _decoder(model)
        for part in text_slices(batches):
            ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())],
                                             ["doc_id", "ids", "text"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, text string")


def digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of ids of each text, and digests of the ids and of the text decoded from them."""
    return encode_and_decode(docs, model).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the 32k model; one row of digests per document."""
    return digests(read_table(spark, root, "documents"), read_model())

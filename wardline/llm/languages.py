"""Language of whole texts by cross-parsing them against sample text of each language.

A text is cut greedily into the longest phrases that occur somewhere in a language's sample. The more alike
text and sample are, the longer and fewer the phrases, so the language whose phrases cost the fewest bits
(their number times the bits to point into the sample) wins. A suffix automaton of the sample finds the longest
match in one step a letter; as a table of states it advances thousands of text parts at once.

Only letters count, without case; whatever stands between two letters is one gap. Long texts are parsed
whole, in parts of SPAN symbols that each begin a new phrase. A text that is null or has no letter gets ``und``
and score 0, as every text does if no labelled row was learned. Repeated rows are judged alike, equal costs
go to the language first in order, and other columns are ignored.
"""

from __future__ import annotations

from functools import lru_cache
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import text_slices
from wardline.sources.tables import read_table

SPAN = 512
OWN_SYMBOLS = 200  # commonest letters of all samples; the others share SHARED_SYMBOLS by code point
SHARED_SYMBOLS = 50
PADDING, GAP, FIRST_LETTER = 0, 1, 2
UNKNOWN = "und"

Samples = tuple[tuple[str, tuple[str, ...]], ...]


@lru_cache(1)
def _lower_letters() -> np.ndarray:
    """For each code point its lower-case letter; 0 for what is no letter."""
    lower = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            small = letter.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    return lower


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``symbols`` from state 0."""
    steps: list[dict[int, int]] = [{}]
    longest, shorter, last = [0], [-1], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        shorter.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = shorter[state]
        if state >= 0:
            target = steps[state][symbol]
            if longest[target] > longest[state] + 1:  # longer strings lead there too: give the shorter ones a state
                split = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[state] + 1)
                shorter.append(shorter[target])
                shorter[target] = split
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = split
                    state = shorter[state]
                target = split
            shorter[new] = target
        last = new
    return steps


class PhraseCounter:
    """Counts the phrases of many symbol sequences at once against one sample.

    The table holds each next state's first place; where no phrase of the sample goes on, it holds the
    complement of the state that a new phrase begins with.
    """

    def __init__(self, sample: np.ndarray, width: int):
        steps = suffix_automaton(sample.tolist())
        fresh = len(steps)  # the state between two phrases
        table = np.full((fresh + 1, width), ~(fresh * width), np.int32)
        for symbol, state in steps[0].items():
            table[:, symbol] = ~(state * width)
        for state, known in enumerate(steps):
            table[state, list(known)] = np.fromiter(known.values(), np.int64, len(known)) * width
        table[:, PADDING] = np.arange(fresh + 1) * width
        self.table, self.fresh = table.ravel(), fresh * width
        self.bits = log2(len(sample) + 1)

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``lanes``."""
        state = np.full(lanes.shape[1], self.fresh, np.int32)
        phrases = np.zeros(lanes.shape[1], np.int32)
        for symbols in lanes:
            state = self.table[state + symbols]
            cut = state >> 31  # -1 where a new phrase begins
            phrases -= cut
            state ^= cut
        return phrases


class LanguageJudge:
    """Cross-parses texts against the samples of all languages."""

    def __init__(self, samples: Samples):
        lower = _lower_letters()
        texts = [lower[_points(" ".join(parts))] for _, parts in samples]
        letters, counts = np.unique(np.concatenate([*texts, np.zeros(0, np.uint32)]), return_counts=True)
        letters = letters[np.argsort(-counts, kind="stable")]
        letters = letters[letters > 0][:OWN_SYMBOLS]
        codes = (FIRST_LETTER + OWN_SYMBOLS + np.arange(0x110000) % SHARED_SYMBOLS).astype(np.uint8)
        codes[letters] = FIRST_LETTER + np.arange(len(letters))
        self.codes = np.where(lower > 0, codes[lower], GAP).astype(np.uint8)
        self.names = [name for name, _ in samples]
        parsed = [self.symbols([" ".join(parts)])[0] for _, parts in samples]
        width = max((int(p.max()) + 1 for p in parsed if len(p)), default=FIRST_LETTER)
        # Letters that no sample holds all cut phrases, so one symbol does for them.
        self.width = width + 1
        self.codes = np.minimum(self.codes, width)
        self.counters = [PhraseCounter(p, self.width) for p in parsed]

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in a row, runs of gaps as one, and the number of each text's symbols."""
        found = self.codes[_points("".join(texts))]
        ends = np.cumsum([len(t) for t in texts])
        before = np.empty_like(found)
        before[1:] = found[:-1]
        starts = ends[:-1][ends[:-1] < len(found)]
        before[starts] = GAP
        before[:1] = GAP
        kept = (found != GAP) | (before != GAP)
        return found[kept], np.diff(np.concatenate([[0], np.cumsum(kept)])[ends], prepend=0)

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        found, sizes = self.symbols(texts)
        parts = -(-sizes // SPAN)
        first_lane, first = np.cumsum(parts) - parts, np.cumsum(sizes) - sizes
        place = np.arange(len(found)) - np.repeat(first, sizes)
        lanes = np.zeros((SPAN, int(parts.sum())), np.uint8)
        lanes[place % SPAN, np.repeat(first_lane, sizes) + place // SPAN] = found
        owner = np.repeat(np.arange(len(texts)), parts)
        bits = np.array([np.bincount(owner, c.count(lanes), len(texts)) * c.bits for c in self.counters])
        if not len(bits):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = np.argmin(bits, 0)
        ranked = np.sort(bits, 0)
        letters = ranked[0] > 0
        lead = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else np.ones(len(texts))
        return [self.names[i] if known else UNKNOWN for i, known in zip(best, letters)], np.where(letters, lead, 0.0)


@lru_cache(1)
def _judge(samples: Samples) -> LanguageJudge:
    return LanguageJudge(samples)


def learn(docs: DataFrame, texts: int = 96, letters: int = 300) -> Samples:
    """Sample text of each value of ``lang``: a part of ``letters`` characters from each of ``texts`` documents at most.

    Texts are dealt into ``texts`` classes by their hash and the lowest hash of each class is taken, at a place the hash
    gives; copies count once and no source is preferred.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("pick"))
    start = F.pmod("pick", F.greatest(F.length("text") - letters, F.lit(0)) + 1).cast("int") + 1
    rows = (known.select("lang", "pick", F.substr("text", start, F.lit(letters)).alias("part"))
            .groupBy("lang", F.pmod("pick", F.lit(texts)).alias("class")).agg(F.min_by("part", "pick").alias("part")).collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows):
        found.setdefault(row["lang"], []).append(row["part"])
    return tuple((lang, tuple(parts)) for lang, parts in sorted(found.items()))


def identify(docs: DataFrame, samples: Samples) -> DataFrame:
    """doc_id, lang_pred and score: by which share the winner's phrases cost fewer bits than the runner-up's."""
    def run(batches):
        judge = _judge(samples)
        for part in text_slices(batches, limit=2 << 20):
            names, scores = judge.judge(pc.fill_null(part.column("text"), "").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones of three quarters of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents")
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Word and shingle hashes of whole Arrow text columns, computed with NumPy inside Spark tasks.

A word is a run of bytes other than space and the control characters tab to carriage return;
A-Z count as a-z. Null texts count as empty. Hashes have 64 bits and depend on the text alone,
so every task on every machine gives the same value for the same word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 17
_RANDOM = np.random.Generator(np.random.PCG64(20250101))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLDED_VALUES = _BYTE_VALUES[_LOWER]


class WordCache(dict):
    """What ``make`` gives for words seen lately.

    When half of ``limit`` is full, its words become the older half and the half before is dropped; a word met again
    moves up. So frequent words stay and memory is bounded.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int = 600_000):
        super().__init__()
        self.make, self.half, self.older = make, limit // 2, {}

    def __missing__(self, word: str) -> bytes:
        made = self.older.get(word)
        if made is None:
            made = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[word] = made
        return made


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; null counts as empty."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def word_spans(texts: pa.Array, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, and for each text the index of its first word and the end of its last."""
    import pyarrow.compute as pc

    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # Cut at spaces, so that the work arrays of one piece at a time are held.
    gaps = np.flatnonzero(spaces[data])
    cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(PIECE_BYTES, gaps[-1] + 1, PIECE_BYTES))]) if len(gaps) else gaps
    hashes, firsts = [], []
    for start, stop in pairwise([0, *cuts.tolist(), len(data)]):
        edges = offsets[slice(*np.searchsorted(offsets, [start, stop]))] - start
        found, first = _piece_words(data[start:stop], edges, spaces)
        hashes.append(found)
        firsts.append(first + start)
    bounds = np.searchsorted(np.concatenate(firsts), offsets)
    return np.concatenate(hashes), bounds[:-1], bounds[1:]


def _piece_words(data: np.ndarray, edges: np.ndarray, spaces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; words also begin at the edges, where a new text does."""
    inside = ~spaces[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    kept = np.flatnonzero(inside)
    first = np.flatnonzero(starts[kept])
    if not len(first):
        return np.zeros(0, np.uint64), first
    sizes = np.diff(np.append(first, len(kept)))
    place = np.arange(len(kept)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    return mix(np.add.reduceat(_FOLDED_VALUES[data[kept]] * powers[place], first)), kept[first]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    if len(hashes) < size:
        return hashes[:0], np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(starts)), ends - starts)
    first = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
    return shingles(hashes, size)[first], first


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; fewer words make one run of them all."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _BASE + hashes[i : len(hashes) - size + 1 + i]
    return mix(total + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; none for a text without words."""
    hashes, starts, ends = word_spans(texts)
    for a, b in zip(starts.tolist(), ends.tolist()):
        yield np.unique(shingles(hashes[a:b], size))


def set_key(own: np.ndarray) -> np.int64:
    """One number for a set of shingle hashes."""
    return mix(np.array([mix(own).sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0]

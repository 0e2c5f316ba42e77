"""Columns of whole numbers packed into compressed binary values, in which tasks hand sorted runs to one another."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Columns of the same length, one behind the other; steps between neighbours are small and compress well."""
    return zstandard.compress(b"".join(np.diff(c.astype("<i8"), prepend=0).tobytes() for c in columns), 1)


def unpack(data: bytes, columns: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), "<i8").reshape(columns, -1), 1)

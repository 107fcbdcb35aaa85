"""Words of a whole Arrow batch as NumPy arrays.

A word is a run of characters other than the space and the controls 0x09 to 0x0D.
Texts are read straight from the batch's UTF-8 buffer, so finding and hashing
words costs a few vector passes over the bytes and no Python work per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
U64 = np.uint64
# Odd 64-bit constants: multipliers invertible modulo 2**64.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def release_memory() -> None:
    """Give freed memory back to the system: a worker process stays alive beside the next stage's work."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n at least."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = max(n, 1 << 16)
        out = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=U64)
            p[0] = 1
            out.append(np.cumprod(p, dtype=U64))
        if size > 4 * CHUNK_BYTES:  # one very long text: not worth keeping
            return out[0], out[1]
        _POWERS[base] = (out[0], out[1])
    return _POWERS[base]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """64-bit hash of values[s:e] for each span, equal for equal content wherever it stands."""
    n = len(values)
    up, down = _powers(base, n + 1)
    total = np.zeros(n + 1, dtype=U64)
    np.cumsum(values * up[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """Words of consecutive texts: byte span and hash of each, and where each text's words begin."""
    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word of each run of ``length`` words inside one text, and the number of its text."""
        counts = np.diff(self.bounds)
        doc = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(self.starts))
        inside = at + length <= self.bounds[1:][doc]
        return at[inside], doc[inside]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end and the n + 1 offsets between them; NULL is empty."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive row ranges of about ``limit`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield slice(first, last)
        first = last


def batch_words(texts: pa.Array, plain: bool = False) -> Iterator[Words]:
    """The words of a batch, in chunks of whole texts; ``plain`` also parts them at ASCII punctuation."""
    data, offsets = text_buffer(texts)
    for rows in row_chunks(offsets):
        at = offsets[rows.start:rows.stop + 1]
        part, at = data[at[0]:at[-1]], at - at[0]
        solid = ~(_SPACE | _PUNCTUATION if plain else _SPACE)[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[at] = True
        before, after = np.zeros_like(solid), np.zeros_like(solid)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        hashes = span_hashes(part.astype(U64) + U64(1), starts, ends, BYTE_BASE)
        yield Words(rows, part, starts, ends, hashes, np.searchsorted(starts, at))

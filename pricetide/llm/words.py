"""Vectorised splitting and hashing of the words in Arrow batches of UTF-8 texts.

A word is a run of bytes outside space and the controls 0x09 to 0x0D. Texts of one
batch lie in one buffer, so a block of documents is hashed by a few array operations
instead of a loop over words. Blocks bound the memory that the arrays take.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One odd 64-bit value per byte, and an odd base with its inverse modulo 2**64.
_BYTE_VALUE = (np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE[LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1 modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base % 2**64, np.uint64)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:n]


def prefix_hash(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Sums of byte values times powers; differences of two entries identify a byte range."""
    values = (_BYTE_VALUE_LOWER if fold_case else _BYTE_VALUE)[data]
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(data)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same wherever the bytes stand."""
    return mix((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some consecutive documents of a batch: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and each document's range of word numbers."""
        inside = ~SEPARATOR[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.zeros(len(self.data), bool)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.zeros(len(self.data), bool)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each lower-cased (A-Z) word, and each document's range of word numbers."""
        starts, ends, bounds = self.words()
        return range_hash(prefix_hash(self.data), starts, ends), bounds


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary column into blocks of about ``limit`` bytes; a longer text stands alone."""
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield Block(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def segment_reduce(op: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``op`` over each document's range of ``values``; ``empty`` where the range is empty."""
    out = np.full((*values.shape[:-1], len(bounds) - 1), empty, values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[..., full] = op.reduceat(values, bounds[full], axis=-1)
    return out

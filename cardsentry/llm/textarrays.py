"""Whole texts as numpy arrays: words, lines and their 64-bit hashes.

Texts arrive as Arrow batches.  Their UTF-8 bytes are cut into blocks of whole
texts so that the arrays built from them stay small, and every step below works
on all texts of a block at once.  White space is the ASCII set of space and
``\\x09``-``\\x0D``, so working on bytes finds the same words as working on
characters.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20)
_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_FOLDED[_WHITE] = 0
_WORD_CODES = _CODES.copy()
_WORD_CODES[_WHITE] = 0
_LINE_CODES = _CODES.copy()
_LINE_CODES[10] = 0

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64, kept between blocks."""
    if len(_powers[base]) < size:
        steps = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Block:
    """Whole texts ``rows`` of a batch: bytes, and where each text starts and ends."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a longer text is a block of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(bounds, bounds[low] + block_bytes, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Block(slice(low, high), raw[bounds[low]:bounds[high]], bounds[low:high + 1] - bounds[low])
        low = high


def white_space(data: np.ndarray) -> np.ndarray:
    return _WHITE[data]


def word_starts(block: Block) -> np.ndarray:
    """Byte positions at which words start."""
    white = _WHITE[block.data]
    before = np.ones(len(white), bool)
    before[1:] = white[:-1]
    begins = block.bounds[:-1]
    before[begins[begins < len(white)]] = True
    return np.flatnonzero(~white & before)


def line_starts(block: Block) -> np.ndarray:
    """Byte positions at which ``\\n``-separated, non-empty stretches start."""
    breaks = block.data == 10
    before = np.ones(len(breaks), bool)
    before[1:] = breaks[:-1]
    begins = block.bounds[:-1]
    before[begins[begins < len(breaks)]] = True
    return np.flatnonzero(~breaks & before)


def span_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to the next; bytes whose code is 0 count for nothing."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    values = codes[data] * _power_table(_BASE, len(data))[:len(data)]
    sums = np.add.reduceat(values, starts)
    return mix(sums * _power_table(_BASE_INVERSE, len(data))[starts])


def words(block: Block, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text within them."""
    starts = word_starts(block)
    hashes = span_hashes(block.data, starts, _FOLDED if fold_case else _WORD_CODES)
    return hashes, np.searchsorted(starts, block.bounds)


def lines(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of all non-empty lines."""
    starts = line_starts(block)
    return span_hashes(block.data, starts, _LINE_CODES), starts


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's bounds within them.

    A text with fewer words gives one run of all its words; one without words gives none.
    """
    count = np.diff(bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out = np.zeros(runs.sum(), np.uint64)
    ends = np.concatenate([[0], np.cumsum(runs)])
    # Positions of the first word of each run, then one pass for each further word.
    first = np.arange(len(out)) + np.repeat(bounds[:-1] - ends[:-1], runs)
    last = np.repeat(bounds[1:], runs)
    factor = 1
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        word = padded[first + k]
        if (count < size).any():
            word = np.where(first + k < last, word, np.uint64(0))
        out += word * np.uint64(factor)
        factor = factor * _BASE % 2**64
    return mix(out), ends


def folded_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the stretches between starts, whatever the case of A-Z; white space only spaces them."""
    return span_hashes(data, starts, _FOLDED)

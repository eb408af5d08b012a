"""Vectorised words, word hashes and shingles over the UTF-8 bytes of many texts at once.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab,
form feed and carriage return.  Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
SHINGLE_WORDS = 5

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class TextBlock(NamedTuple):
    """Rows ``first`` to ``last`` of a batch; text k is ``data[offsets[k]:offsets[k + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word w is ``data[starts[w]:ends[w]]``; text k has the words ``bounds[k]`` to ``bounds[k + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of about ``block_bytes``; null counts as empty, texts stay whole."""
    texts = column.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield TextBlock(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> Words:
    """Words of each text; ``separator`` says for each byte whether it ends a word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    blank = separator[data]
    after_blank, before_blank = np.ones(len(data), bool), np.ones(len(data), bool)
    after_blank[1:] = blank[:-1]
    before_blank[:-1] = blank[1:]
    after_blank[offsets[:-1][offsets[:-1] < len(data)]] = True
    before_blank[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(after_blank & ~blank)
    ends = np.flatnonzero(before_blank & ~blank) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``, by default with A-Z as a-z; equal bytes give equal hashes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data] if fold_case else data] * powers[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and their bounds.

    A text of fewer words gives one shingle of all of them; one without words gives none.
    """
    n_words = np.diff(bounds)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    out_bounds = np.concatenate(([0], np.cumsum(counts)))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], counts) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(n_words, size), counts)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    folded = length.astype(np.uint64)
    for k in range(size):
        folded = np.where(k < length, folded * np.uint64(_BASE) + padded[first + k], folded)
    return mix(folded), out_bounds

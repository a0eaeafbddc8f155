"""Words of Arrow text columns, hashed a whole column at a time.

A word is a run of bytes other than ASCII white space, with A-Z in lower
case. Hashes are computed on the column's own byte buffer by prefix sums, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20
SLAB_ROWS = (1 << 16) - 1
_SPACES = (0x20, *range(0x09, 0x0E))
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _byte_tables(letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte belongs to a word, and a random value for each."""
    in_word = np.ones(256, bool)
    in_word[list(_SPACES)] = False
    if letters:
        in_word[:128] = [chr(b).isalpha() for b in range(128)]
    lower = np.arange(256)
    lower[65:91] += 32
    return in_word, mix(np.arange(1, 257, dtype=np.uint64))[lower]


@lru_cache(2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse modulo 2**64."""
    up = np.full(n, _MULTIPLIER, np.uint64)
    down = np.full(n, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def slabs(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch holding about 1 MB of text and fewer than 65,536 rows each
    (one row at least), with the text's bytes and row offsets. A null text is empty."""
    text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLAB_BYTES, "right")) - 1)
        last = min(last, first + SLAB_ROWS)
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each row's word offsets.

    With ``letters``, words are runs of letters: ASCII signs and digits part them too.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _byte_tables(letters)[0][data]
    starts, ends = inside[:-1].copy(), inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    ends &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return begin, end, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and each row's word offsets."""
    begin, end, rows = word_spans(data, offsets, letters)
    size = max(SLAB_BYTES, 1 << int(len(data)).bit_length())
    up, down = powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_tables()[1][data] * up[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64)), rows


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each row's distinct runs of ``width`` words, as sorted 64-bit hashes.

    A row with fewer words has its whole sequence as its only run; a row
    without words has none.
    """
    words, rows = word_hashes(data, offsets)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += words[i:len(runs) + i] * factor
    runs = mix(runs)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= width:
            own = np.sort(runs[a:b - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif b > a:
            short = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short])))
        else:
            sets.append(words[:0])
    return sets

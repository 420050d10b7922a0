"""Texts as flat byte arrays: reading them from Arrow batches and hashing their words.

Hashes of byte ranges come from prefix sums of a polynomial in an odd base
modulo 2**64, so every range of a text is hashed in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the n + 1 bounds between them; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data or b"", np.uint8)
    if not len(bounds):
        return flat[:0], np.zeros(1, np.int64)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``limit`` bytes: (first, end, bytes, bounds)."""
    data, bounds = text_arrays(column)
    first = 0
    while first < len(bounds) - 1:
        end = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        end = max(end, first + 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    ups = np.full(1 << bits, BASE, np.uint64)
    downs = np.full(1 << bits, pow(BASE, -1, 1 << 64), np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups), np.cumprod(downs)


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base, and of its inverse, modulo 2**64."""
    return _powers(max(20, int(count).bit_length()))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable as a hash."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA0761D6478BD642F)
    values ^= values >> np.uint64(32)
    return values


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hashes`` takes the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][:len(data)],
              out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), equal for equal contents anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word of the texts.

    Words are the runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; a word never spans two texts.
    """
    inside = ~IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[:-1][np.diff(bounds) > 0]
    opens[cuts] = inside[cuts]
    closes[cuts[1:] - 1] = inside[cuts[1:] - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z lower-cased, and each text's bounds among them."""
    starts, ends = word_spans(data, bounds)
    return (range_hashes(prefix_sums(LOWER[data]), starts, ends),
            np.searchsorted(starts, bounds))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, and each text's bounds among them.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(bounds), np.int64)
    np.cumsum(sizes, out=out[1:])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], sizes)
    stop = np.repeat(bounds[1:], sizes)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = at + k
        factor = np.uint64(pow(BASE, 2 * k + 3, 1 << 64))
        total += np.where(here < stop, words[np.minimum(here, len(words) - 1)] * factor,
                          np.uint64(k)) if len(at) else total
    return mix(total), out

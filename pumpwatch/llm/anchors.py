"""Content-chosen anchors that bring all copies of a long byte string together.

Every string of ``length`` bytes has one anchor: its short gram with the least
hash (the leftmost, if that gram repeats). Equal strings have equal anchors at
equal offsets, wherever they stand, so grouping by anchor never parts them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pumpwatch.llm.texts import prefix_sums, range_hashes

GRAM = 32
PLACE_BITS = 28


@dataclass
class Runs:
    """Runs of neighbouring string starts that share an anchor, over several texts.

    The strings of a run start at ``start`` to ``start + count - 1`` in text
    ``owner``; ``anchor`` is the hash of the gram that they share, in 48 bits. Two
    grams with one hash only put strangers into one group.
    """

    owner: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Runs:
    """The runs of all strings of ``length`` bytes of each text, in order."""
    owner = np.flatnonzero(np.diff(bounds) >= length)
    grams = len(data) - GRAM + 1
    if not len(owner):
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64))
    hashes = range_hashes(prefix_sums(data), np.arange(grams), np.arange(GRAM, len(data) + 1))
    # The place below the hash makes the leftmost of equal grams the least.
    if len(data) >= 1 << PLACE_BITS:
        raise ValueError("a single text of 256 MB or more can't be anchored")
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~mask) | np.arange(grams, dtype=np.uint64)
    window, span = length - GRAM + 1, 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & mask).astype(np.int64)
    sizes = np.diff(bounds)[owner] - length + 1
    before = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(bounds[owner] - before, sizes)
    place = place[at]
    opens = np.concatenate([[True], place[1:] != place[:-1]])
    opens[before] = True
    first = np.flatnonzero(opens)
    text = np.repeat(owner, sizes)[first]
    return Runs(text, at[first] - bounds[text], np.diff(np.append(first, len(place))),
                hashes[place[first]] >> np.uint64(16))

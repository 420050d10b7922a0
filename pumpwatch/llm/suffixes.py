"""Suffix sorting by induction, with queues that spill to disk.

The suffixes that start a rising stretch of symbols ("leftmost smaller" ones)
are sorted first, by recursion on the names of the stretches. From them all
other suffixes follow: each sorted suffix puts its left neighbour into the
queue of that neighbour's first symbol, once upwards for the falling suffixes
and once downwards for the rising ones. A queue hands out its symbols in order
and each symbol's suffixes in their final order, so nothing is compared again.
The tuples in the queues carry the length of the prefix shared with the tuple
before, capped at the length that the caller asks for.

Queues keep ``memory`` tuples and write the rest to a scratch file of the task,
which is read back in order and removed with the queue.
"""

from __future__ import annotations

import heapq
import tempfile
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 18
SMALL = 1 << 22


class SymbolQueue:
    """Suffix tuples (position, shared prefix) by symbol, each symbol's in the order they came."""

    def __init__(self, descending: bool = False, memory: int = 1 << 23) -> None:
        self.parts: dict[int, list] = defaultdict(list)
        self.sign = -1 if descending else 1
        self.heap: list[int] = []
        self.memory, self.held, self.file = memory, 0, None

    def push(self, symbol: int, position: np.ndarray, shared: np.ndarray) -> None:
        if symbol not in self.parts:
            heapq.heappush(self.heap, self.sign * symbol)
        self.parts[symbol].append((position, shared))
        self.held += len(position)
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts.values():
            for k, part in enumerate(parts):
                if len(part) == 2:
                    at = self.file.tell()
                    self.file.write(part[0].astype(np.int64).tobytes())
                    self.file.write(part[1].astype(np.uint16).tobytes())
                    parts[k] = (at, len(part[0]), None)
        self.held = 0

    def next_symbol(self) -> int | None:
        return self.sign * self.heap[0] if self.heap else None

    def take(self, symbol: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hand out the blocks of a symbol, also those pushed meanwhile."""
        while symbol in self.parts:
            parts = self.parts.pop(symbol)
            self.heap.remove(self.sign * symbol) if self.heap[0] != self.sign * symbol else (
                heapq.heappop(self.heap))
            group, size = [], 0
            for k, part in enumerate(parts):
                if len(part) == 2:
                    self.held -= len(part[0])
                else:
                    self.file.seek(part[0])
                    part = (np.frombuffer(self.file.read(8 * part[1]), np.int64),
                            np.frombuffer(self.file.read(2 * part[1]), np.uint16))
                group.append(part)
                size += len(part[0])
                if size >= BLOCK or k == len(parts) - 1:
                    yield tuple(np.concatenate(column) for column in zip(*group, strict=True))
                    group, size = [], 0


def least_between(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of values[first:end] for each pair of bounds."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        above = levels[-1].copy()
        above[:-half] = np.minimum(above[:-half], levels[-1][half:])
        levels.append(above)
    table = np.concatenate(levels)
    level = np.frexp((end - first).astype(np.float64))[1] - 1
    base = level * len(values)
    return np.minimum(table[base + first], table[base + end - (1 << level)])


class Induction:
    """One pass over sorted suffixes that queues their left neighbours."""

    def __init__(self, text: np.ndarray, queue: SymbolQueue, cap: int, symbols: int) -> None:
        self.text, self.queue, self.cap = text, queue, cap
        self.since = np.zeros(symbols if cap else 0, np.uint16)

    def new_symbol(self) -> None:
        self.since[:] = 0  # suffixes with other first symbols share nothing

    def scan(self, position: np.ndarray, shared: np.ndarray, chosen: np.ndarray) -> None:
        """Queue position - 1 of the chosen suffixes of a block."""
        index = np.flatnonzero(chosen)
        if self.cap and not len(index):
            np.minimum(self.since, shared.min(initial=self.cap), out=self.since)
        if not len(index):
            return
        symbol = self.text[position[index] - 1]
        order = np.argsort(symbol, kind="stable")
        symbol, index = symbol[order], index[order]
        opens = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
        names = symbol[opens]
        if self.cap:
            first = np.concatenate([[0], index[:-1] + 1])
            first[opens] = 0
            kept = least_between(shared, first, index + 1)
            kept[opens] = np.minimum(kept[opens], self.since[names])
            kept = np.minimum(kept + 1, self.cap).astype(np.uint16)
            rest = np.minimum.accumulate(np.append(shared, np.uint16(self.cap))[::-1])[::-1]
            last = index[np.append(opens[1:], len(index)) - 1]
            np.minimum(self.since, rest[0], out=self.since)
            self.since[names] = rest[last + 1]
        else:
            kept = np.zeros(len(index), np.uint16)
        moved = position[index] - 1
        for name, a, b in zip(names.tolist(), opens.tolist(),
                              [*opens[1:].tolist(), len(index)], strict=True):
            self.queue.push(name, moved[a:b], kept[a:b])


def refine(rank: np.ndarray, active: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order ties in ``rank`` by ``key``; returns the sorted active items and where groups open.

    A rank is the number of items before an item's group, so it stays valid as
    groups are split.
    """
    order = np.lexsort((key, rank[active]))
    items, key = active[order], key[order]
    old = rank[items]
    fresh = np.concatenate([[True], old[1:] != old[:-1]])
    split = fresh | np.concatenate([[True], key[1:] != key[:-1]])
    place = np.arange(len(items))
    rank[items] = old + (np.maximum.accumulate(np.where(split, place, 0))
                         - np.maximum.accumulate(np.where(fresh, place, 0)))
    return items, split


def in_ties(split: np.ndarray) -> np.ndarray:
    """Which sorted items share their group with another."""
    return ~(split & np.append(split[1:], True))


def doubled_order(names: np.ndarray) -> np.ndarray:
    """All suffixes of a string that fits in memory, sorted by doubling the compared length."""
    rank = np.zeros(len(names), np.int64)
    items, split = refine(rank, np.arange(len(names)), names)
    step = 1
    while len(active := items[in_ties(split)]):
        after = np.append(rank, -1)[np.minimum(active + step, len(names))]
        items, split = refine(rank, active, after)
        step *= 2
    out = np.empty(len(names), np.int64)
    out[rank] = np.arange(len(names))
    return out


def stretch_names(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """An order-keeping name for each stretch from one of the ``starts`` up to the next, inclusive."""
    ends = np.append(starts[1:] + 1, len(text) + 1)  # the last one includes the end of the text
    top = np.uint64(int(text.max()) + 2)
    bits = int(top).bit_length()
    width = 64 // bits
    rank, active, done = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(active):
        key = np.zeros(len(active), np.uint64)
        for k in range(done, done + width):
            at = starts[active] + k
            # A stretch that ends first is the larger one, as its last symbol starts to rise.
            symbol = text[np.minimum(at, len(text) - 1)].astype(np.uint64) + np.uint64(1)
            symbol[at == len(text)] = 0
            symbol[at >= ends[active]] = top
            key = (key << np.uint64(bits)) | symbol
        done += width
        items, split = refine(rank, active, key)
        items = items[in_ties(split)]
        active = items[ends[items] - starts[items] > done]
        # Stretches that ended stay equal; they never tie with longer ones.
    return np.unique(rank, return_inverse=True)[1]


def shared_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, cap: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``cap``."""
    out, active = np.zeros(len(a), np.uint16), np.arange(len(a))
    end = len(text)
    for k in range(cap):
        x, y = a[active] + k, b[active] + k
        same = (x < end) & (y < end) & (text[np.minimum(x, end - 1)] == text[np.minimum(y, end - 1)])
        active = active[same]
        if not len(active):
            break
        out[active] += 1
    return out


def sorted_suffixes(text: np.ndarray, cap: int = 0, small: int = SMALL, memory: int = 1 << 23
                    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of an integer string, largest first: blocks of (position, shared prefix).

    The shared prefix is the one with the suffix before, up to ``cap``; with a
    cap of 0 it is not kept. Reduced strings up to ``small`` are sorted in memory,
    longer ones by recursion.
    """
    if not len(text):
        return
    symbols = int(text.max()) + 1
    step = np.sign(np.diff(text.astype(np.int64), append=-1))
    turns = np.flatnonzero(step)
    rising = step[turns[np.searchsorted(turns, np.arange(len(text)))]] > 0
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(starts) > 1:
        names = stretch_names(text, starts)
        if len(names) <= small:
            order = doubled_order(names)
        else:
            order = np.concatenate([p for p, _ in sorted_suffixes(names, 0, small, memory)])[::-1]
        seeds = starts[order]
    else:
        seeds = starts
    seed_shared = np.zeros(len(seeds), np.uint16)
    if cap and len(seeds):
        seed_shared[1:] = shared_prefix(text, seeds[1:], seeds[:-1], cap)
    seed_symbol = text[seeds]

    def seam(a: np.ndarray, b: np.ndarray) -> int:
        return int(shared_prefix(text, a, b, cap)[0]) if cap else 0

    # Upwards: falling suffixes, each symbol's before the seeds of the same symbol.
    falling, queue = SymbolQueue(descending=True, memory=memory), SymbolQueue(memory=memory)
    up = Induction(text, queue, cap, symbols)
    queue.push(int(text[-1]), np.array([len(text) - 1]), np.zeros(1, np.uint16))
    at = 0
    while at < len(seeds) or queue.heap:
        symbol = queue.next_symbol()
        if at < len(seeds) and (symbol is None or seed_symbol[at] < symbol):
            symbol = int(seed_symbol[at])
        up.new_symbol()
        last = None
        for position, shared in queue.take(symbol):
            if last is None:
                shared = shared.copy()
                shared[0] = 0
            falling.push(symbol, position, shared)
            left = text[np.maximum(position - 1, 0)]
            up.scan(position, shared, (position > 0) & (left >= symbol))
            last = position[-1:]
        end = int(np.searchsorted(seed_symbol, symbol, "right"))
        for a in range(at, end, BLOCK):
            position, shared = seeds[a:min(a + BLOCK, end)], seed_shared[a:min(a + BLOCK, end)].copy()
            if a == at:
                shared[0] = seam(last, position[:1]) if last is not None else 0
            up.scan(position, shared, position > 0)
        at = end

    # Downwards: rising suffixes, each symbol's before its falling ones.
    queue = SymbolQueue(descending=True, memory=memory)
    down = Induction(text, queue, cap, symbols)
    while falling.heap or queue.heap:
        symbol = max(s for s in (falling.next_symbol(), queue.next_symbol()) if s is not None)
        down.new_symbol()
        last = None
        for position, shared in queue.take(symbol):
            if last is None:
                shared = shared.copy()
                shared[0] = 0
            left = text[np.maximum(position - 1, 0)]
            down.scan(position, shared, (position > 0) & (left <= symbol))
            yield position, shared
            last = position[-1:]
        carried = None
        for position, shared in reversed(list(falling.take(symbol))):
            # Upwards, a tuple's prefix was shared with the suffix below it; now with the one above.
            position = position[::-1]
            top = carried if carried is not None else (
                seam(last, position[:1]) if last is not None else 0)
            carried = int(shared[0])
            shared = np.concatenate([[top], shared[:0:-1]]).astype(np.uint16)
            left = text[np.maximum(position - 1, 0)]
            down.scan(position, shared, (position > 0) & (left < symbol))
            yield position, shared

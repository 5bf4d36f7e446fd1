"""Suffix arrays by two-stage sorting, for finding long repeated strings.

Only suffixes that are smaller than their successor are sorted directly. The
others follow by induction: scanning the sorted suffixes bucket by bucket (a
bucket holds those with the same first byte) puts each one's predecessor, if that
is larger than its successor, behind what its own bucket holds so far.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def _words(data: np.ndarray, room: int) -> np.ndarray:
    """The 8 bytes from each position on as one big-endian number, past the end zeros."""
    padded = np.concatenate([data, np.zeros(room + WORD, np.uint8)])
    out = np.zeros(len(data) + room, np.uint64)
    for k in range(WORD):
        out = out << np.uint64(8) | padded[k : k + len(out)]
    return out


def _firsts(new: np.ndarray) -> np.ndarray:
    """For each place the last place up to it that is marked ``new``."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _sort_directly(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` ordered by the ``depth`` bytes that follow them."""
    if not len(at):
        return at
    keys = words[at]
    by = np.argsort(keys, kind="stable")
    order, keys = at[by], keys[by]
    # Each group of equal suffixes is named by the place of its first one.
    group = _firsts(np.append(True, keys[1:] != keys[:-1]))
    tied = np.arange(len(order))
    for done in range(WORD, depth, WORD):
        # Only suffixes that are still equal are compared further.
        same = np.append(group[1:] == group[:-1], False)
        same[1:] |= same[:-1]
        tied, group = tied[same], group[same]
        if not len(tied):
            break
        part = order[tied]
        keys = words[part + done]
        by = np.lexsort((keys, group))
        order[tied], keys = part[by], keys[by]
        group = tied[_firsts(np.append(True, (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])))]
    return order


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``data`` ordered by the suffixes that start there, compared over ``depth`` bytes at least.

    ``wanted`` marks the positions to order; a few that induction needs may come with them.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is larger than its successor if the next different byte is smaller; the end is smallest.
    change = np.flatnonzero(data[1:] != data[:-1])
    ends = np.append(change, n - 1)
    falls = np.append(data[change] > data[change + 1], True)
    larger = np.repeat(falls, np.diff(ends, prepend=-1))
    chosen = np.ones(n, bool) if wanted is None else wanted.copy()
    if wanted is not None:
        # An induced suffix needs all after it up to the next one that is sorted directly.
        stops = np.append(np.flatnonzero(~larger), n)
        last = np.flatnonzero(chosen & larger & ~np.append(chosen[1:], False))
        for first, stop in zip(last, stops[np.searchsorted(stops, last)], strict=True):
            chosen[first : stop + 1] = True
    direct = _sort_directly(_words(data, depth), np.flatnonzero(chosen & ~larger), depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    if chosen[n - 1]:
        buckets[data[n - 1]].append(np.array([n - 1]))

    def induce(scanned: np.ndarray, own: int) -> np.ndarray:
        """Append the larger predecessors to their buckets; returns those that fall into the scanned one."""
        before = scanned[scanned > 0] - 1
        before = before[larger[before] & chosen[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        cuts = np.searchsorted(data[before], np.arange(257))
        for c in np.flatnonzero(np.diff(cuts)):
            if c != own:
                buckets[c].append(before[cuts[c] : cuts[c + 1]])
        return before[cuts[own] : cuts[own + 1]]

    out = []
    for c in range(256):
        scan = np.concatenate(buckets[c]) if buckets[c] else np.zeros(0, np.int64)
        while len(scan):
            out.append(scan)
            scan = induce(scan, c)
        if bounds[c] < bounds[c + 1]:
            out.append(direct[bounds[c] : bounds[c + 1]])
            induce(out[-1], c)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, each suffix of ``order`` shares with the one before it.

    Lengths below the limit are rounded down to whole 8-byte words.
    """
    words = _words(data, limit)
    shared = np.zeros(len(order), np.int64)
    at = np.arange(1, len(order))
    for done in range(0, limit, WORD):
        # Of the last word only the bytes within the limit count.
        differ = words[order[at] + done] ^ words[order[at - 1] + done]
        at = at[differ >> np.uint64(8 * max(0, done + WORD - limit)) == 0]
        shared[at] = min(done + WORD, limit)
    return shared


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which positions marked in ``starts`` begin a string of ``length`` bytes that begins at another marked one too."""
    order = suffix_array(data, length, starts)
    run = np.cumsum(common_prefixes(data, order, length) < length)
    counted = starts[order]
    times = np.bincount(run[counted], minlength=int(run[-1]) + 1 if len(run) else 0)
    out = np.zeros(len(data), bool)
    out[order[counted & (times[run] > 1)]] = True
    return out

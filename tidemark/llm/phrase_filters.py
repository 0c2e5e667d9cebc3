"""Counting quotient filters over packed word-id phrases.

A phrase of k words is k 64-bit word ids.  An invertible permutation mixes all
of them into the first one, the head.  The leading bits of the head say where an
entry lies (its slice of the filter and, within it, its quotient), so only the
remainder is stored: nothing is lost, and a filter gives back its phrases and
their exact counts.  Entries are ordered by head, so filters of several shards
are merged slice by slice.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
UNMIX = np.uint64(pow(int(MIX), -1, 1 << 64))
HALF = np.uint64(32)


def _tail(words: np.ndarray) -> np.ndarray:
    """A value that depends on all ids but the first."""
    total = np.zeros(words.shape[1], np.uint64)
    for word in words[1:]:
        total = (total ^ word) * MIX
        total ^= total >> HALF
    return total


def permuted(words: np.ndarray) -> np.ndarray:
    """Phrases as rows of ids (k, n), with the first id replaced by the head."""
    out = words.copy()
    head = (words[0] + _tail(words)) * MIX
    head ^= head >> HALF
    out[0] = head * MIX
    return out


def restored(entries: np.ndarray) -> np.ndarray:
    """The word ids of permuted phrases."""
    out = entries.copy()
    head = entries[0] * UNMIX
    head ^= head >> HALF
    out[0] = head * UNMIX - _tail(entries)
    return out


def combined(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries in the order of their heads, equal ones added up."""
    if not len(counts):
        return entries, counts
    order = np.argsort(entries[0])
    entries = entries[:, order]
    same_head = entries[0, 1:] == entries[0, :-1]
    equal = same_head & (entries[1:, 1:] == entries[1:, :-1]).all(axis=0)
    if (same_head & ~equal).any():  # different phrases share a head and may alternate: order them by all ids
        again = np.lexsort(entries[::-1])
        order, entries = order[again], entries[:, again]
        equal = (entries[:, 1:] == entries[:, :-1]).all(axis=0)
    starts = np.flatnonzero(np.concatenate(([True], ~equal)))
    return entries[:, starts], np.add.reduceat(counts[order], starts)


def totals(places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in order, the counts of equal ones added up."""
    order = np.argsort(places)
    places = places[order]
    starts = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1]))) if len(places) else order
    return places[starts], np.add.reduceat(counts[order], starts) if len(places) else counts


def packed_totals(places: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, list]:
    """Ordered 32-bit places and their counts, per slice of the leading ``bits`` (16 at most).

    ``fill`` holds the number of places per value of their leading 16 bits, ``rest`` the other 16 bits.
    """
    slices, starts = np.unique(places >> np.uint32(32 - bits), return_index=True)
    ends = [*starts[1:].tolist(), len(places)]
    fill = np.bincount(places >> np.uint32(16), minlength=1 << 16).reshape(1 << bits, -1)
    fill = fill.astype(np.min_scalar_type(int(fill.max())))
    rest, counts = places.astype(np.uint16), counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return {"slice": slices.astype(np.int64).tolist(), "fill": [fill[s].tobytes() for s in slices],
            "rest": [rest[a:b].tobytes() for a, b in zip(starts, ends)],
            "counts": [counts[a:b].tobytes() for a, b in zip(starts, ends)]}


def unpacked_totals(bits: int, part: int, fill: bytes, rest: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The places and counts of one slice."""
    values, low = 1 << (16 - bits), np.frombuffer(rest, np.uint16)
    held = np.frombuffer(fill, f"u{len(fill) // values}")
    high = np.repeat(np.arange(values, dtype=np.uint32) + np.uint32(part * values), held)
    return high << np.uint32(16) | low, np.frombuffer(counts, f"u{len(counts) // len(low)}").astype(np.int64)


def packed(entries: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, list]:
    """Combined entries as one compact filter per slice of the leading ``bits``.

    ``fill`` holds the number of entries per quotient, ``rest`` the remainders
    and ``counts`` counters of the fewest bytes that hold them.
    """
    whole = -(-bits // 8)  # leading bytes of the head that slice and quotient stand for
    slices, starts = np.unique(entries[0] >> np.uint64(64 - bits), return_index=True)
    ends = [*starts[1:].tolist(), entries.shape[1]]
    quotients = 1 << (8 * whole - bits)
    place = (entries[0] >> np.uint64(64 - 8 * whole)).astype(np.int64) % quotients
    place += np.repeat(np.arange(len(slices)) * quotients, np.diff([*starts, entries.shape[1]]))
    fill = np.bincount(place, minlength=len(slices) * quotients).astype(np.uint32).reshape(len(slices), quotients)
    rest = np.ascontiguousarray(entries.T).view(np.uint8)
    rest = np.delete(rest, np.s_[8 - whole:8], axis=1)
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return {"slice": slices.astype(np.int64).tolist(), "fill": [f.tobytes() for f in fill],
            "rest": [rest[a:b].tobytes() for a, b in zip(starts, ends)],
            "counts": [counts[a:b].tobytes() for a, b in zip(starts, ends)]}


def unpacked(k: int, bits: int, part: int, fill: bytes, rest: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The entries (k, n) and counts of one slice."""
    whole = -(-bits // 8)
    held = np.frombuffer(fill, np.uint32)
    size = int(held.sum())
    place = np.repeat(np.arange(len(held), dtype=np.uint64), held) + np.uint64(part * len(held))
    rows = np.zeros((size, 8 * k), np.uint8)
    stored = np.frombuffer(rest, np.uint8).reshape(size, 8 * k - whole)
    rows[:, :8 - whole], rows[:, 8:] = stored[:, :8 - whole], stored[:, 8 - whole:]
    entries = np.ascontiguousarray(rows.view(np.uint64).T)
    entries[0] |= place << np.uint64(64 - 8 * whole)
    return entries, np.frombuffer(counts, f"u{len(counts) // size}").astype(np.int64)

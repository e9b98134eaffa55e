"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

A key that was stored is always found; one that was not is found once in 256
times. Keys map to one slot in each of three neighbouring segments, and the
exclusive-or of the three bytes gives the key's fingerprint.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QII")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key, in three segments that follow each other."""
    first = (mixed >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)
    inside = [mixed, mixed >> np.uint64(11), mixed >> np.uint64(22)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + part % np.uint64(segment)
                     for i, part in enumerate(inside)], axis=1).astype(np.int64)


def _fingerprints(mixed: np.ndarray) -> np.ndarray:
    return ((mixed ^ (mixed >> np.uint64(40))) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (64-bit integers, repeats allowed)."""
    keys = np.unique(np.asarray(keys).astype(np.int64).view(np.uint64))
    segment = 1 << max(2, int(np.log2(max(len(keys), 1)) / 1.74 + 1.5))
    seed = 1
    while True:
        # Small sets need more room; a failed layout is tried again, a little larger.
        room = len(keys) * (1.125 + 3 / np.sqrt(len(keys) + 1) + 0.02 * (seed - 1)) + 8
        segments = int(np.ceil(room / segment)) + 2
        table = _filled(_mixed(keys, seed), segment, segments)
        if table is not None:
            return _HEADER.pack(seed, segment, segments) + table.tobytes()
        seed += 1


def _filled(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray | None:
    """Peel the keys that have a slot to themselves, layer by layer, then fill
    the slots from the last layer to the first. None if keys are left over."""
    slots, left, layers = _slots(mixed, segment, segments), np.arange(len(mixed)), []
    while len(left):
        own = np.bincount(slots[left].ravel(), minlength=segment * segments)[slots[left]] == 1
        free = own.any(axis=1)
        if not free.any():
            return None
        layers.append((left[free], own[free].argmax(axis=1)))
        left = left[~free]
    table = np.zeros(segment * segments, dtype=np.uint8)
    for rows, which in reversed(layers):
        three = slots[rows]
        table[three[np.arange(len(rows)), which]] = (
            _fingerprints(mixed[rows]) ^ np.bitwise_xor.reduce(table[three], axis=1))
    return table


def contains(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set that ``stored`` was built from."""
    seed, segment, segments = _HEADER.unpack_from(stored)
    table = np.frombuffer(stored, dtype=np.uint8, offset=_HEADER.size)
    mixed = _mixed(np.asarray(keys).astype(np.int64).view(np.uint64), seed)
    found = np.bitwise_xor.reduce(table[_slots(mixed, segment, segments)], axis=1)
    return found == _fingerprints(mixed)

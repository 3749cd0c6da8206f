"""Minimal perfect hashing: the numbers 0 to n - 1 for n distinct keys, in a few bits each.

Keys are spread over a row of bits.  Where a key is alone it takes the place; the others
go on to a smaller row.  A key's number is how many places are taken before its own.  A
foreign key gets some number too, so whoever looks one up must compare the key.
"""

from __future__ import annotations

import numpy as np

from quayflow.llm.parts import mixed

#: Places for each key that is left.
ROOM = 2


def place(keys: np.ndarray, size: int, row: int) -> np.ndarray:
    """Where the keys lie in a row of bits; different in every row."""
    salt = np.array([(row + 1) * 0x9E3779B97F4A7C15 % (1 << 64)], np.uint64)
    return (mixed(keys ^ salt) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys``: distinct 64-bit numbers."""
        self.rows: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken, left = 0, keys.view(np.uint64)
        while len(left):
            size = -(-ROOM * len(left) // 64) * 64
            at = place(left, size, len(self.rows))
            alone = np.bincount(at, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            before = taken + np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]))
            self.rows.append((size, bits, before))
            taken, left = taken + int(alone.sum()), left[~alone[at]]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; for some foreign keys 0."""
        found, left, keys = np.zeros(len(keys), np.int64), np.arange(len(keys)), keys.view(np.uint64)
        for row, (size, bits, before) in enumerate(self.rows):
            at = place(keys[left], size, row)
            word, bit = at >> 6, np.uint64(1) << (at & 63).astype(np.uint64)
            taken = bits[word] & bit != 0
            here = word[taken]
            found[left[taken]] = before[here] + np.bitwise_count(bits[here] & (bit[taken] - np.uint64(1)))
            left = left[~taken]
        return found

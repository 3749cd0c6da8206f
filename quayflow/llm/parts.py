"""Hashes of any part of a sequence, from sums over its beginnings."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xD6E8FEB86659FD93)


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(32)) * MIXER
    return (value ^ value >> np.uint64(32)) * MIXER


class PartHashes:
    """Equal parts have equal hashes wherever they lie, in any sequence."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, BASE, np.uint64))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
        self.backward = np.cumprod(np.full(len(values) + 1, pow(BASE, -1, 1 << 64), np.uint64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int, salt: np.ndarray | int = 0) -> np.ndarray:
        """Hashes of the parts of given starts and lengths; ``salt`` keeps kinds apart."""
        value = (self.sums[starts + lengths] - self.sums[starts]) * self.backward[starts]
        return mixed(value + mixed(np.atleast_1d(lengths).astype(np.uint64) + np.uint64(1) + (np.asarray(salt) << 32).astype(np.uint64)))

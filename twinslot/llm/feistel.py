"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from twinslot.llm.arrays import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network over the next power of four, restricted by cycle-walking.

    Out-of-range outputs are permuted again until they are in range, which takes fewer than four
    passes on average. Suitable for shuffling, but not cryptographically secure.
    """

    size: int
    key: str

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys())

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in 0 .. {self.size - 1}")
        network = self._network(round_keys)
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, round_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = 2**half_bits - 1

        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            return right << half_bits | left

        return apply_rounds

"""The wavelet matrix of Claude, Navarro and Ordóñez (2015), implemented with NumPy arrays.

Plane 0 stores the most significant bit of every value. The values are then stably partitioned, zeros
before ones, and the next plane stores their next bit. The planes use no more bits than the values
themselves, and rank and select on them support access, count and locate queries.
"""

from functools import cached_property

import numpy as np

from variantlake.llm.batches import sizes_to_offsets


class BitPlane:
    """A bit vector packed into 64-bit words, with at least one padding bit."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view("<u8"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before_word[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        ones = self._ones_before_word[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of `bit` at each zero-based rank."""
        ones = self._ones_before_word
        word_ranks = ones if bit else 64 * np.arange(len(ones)) - ones
        word_idx = word_ranks.searchsorted(ranks, "right") - 1
        matches = (
            np.unpackbits(
                self.words[word_idx].view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
            == bit
        )
        return 64 * word_idx + (
            matches.cumsum(axis=1, dtype=np.uint8)
            > (ranks - word_ranks[word_idx])[:, None]
        ).argmax(axis=1)

    def descend(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map the positions of values with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    def __init__(self, planes: list[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & 1 << shift != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def values(self) -> np.ndarray:
        """Decode all values by inverting each plane's permutation, starting from the last plane."""
        values = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            restored = np.empty_like(values)
            zero_positions = np.flatnonzero(~bits)
            restored[zero_positions] = values[: len(zero_positions)]
            restored[np.flatnonzero(bits)] = values[len(zero_positions) :] | 1 << shift
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of `value` in positions [start, stop)."""
        return len(self._last_range(value, start, len(self) if stop is None else stop))

    def locate(self, value: int) -> np.ndarray:
        """Return the positions of `value` in ascending order."""
        match_range = self._last_range(value, 0, len(self))
        positions = np.arange(match_range.start, match_range.stop)
        for plane, bit in reversed(self._path(value)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _path(self, value: int) -> list[tuple[BitPlane, bool]]:
        return [
            (plane, bool(value >> len(self.planes) - depth & 1))
            for depth, plane in enumerate(self.planes, 1)
        ]

    def _last_range(self, value: int, start: int, stop: int) -> range:
        """Map the occurrences of `value` in [start, stop) to their contiguous range after the last plane."""
        if not 0 <= value < 1 << len(self.planes):
            return range(0)
        bounds = np.array([start, stop])
        for plane, bit in self._path(value):
            bounds = plane.descend(bit, bounds)
        return range(*bounds)

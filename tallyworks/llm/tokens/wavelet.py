"""Wavelet matrix: a self-indexed integer sequence with access, rank and select queries.

Bit plane 0 stores the most significant bit of each value. The values are then stably partitioned
by that bit, zeros first, and the next plane stores their next bit. Rank (counting bits) maps a
position to the next plane, and select (finding the n-th bit) maps it back (Claude, Navarro and
Ordóñez, "The wavelet matrix", 2015). Each query takes one step per plane, regardless of the
sequence length.
"""

from collections.abc import Sequence

import numpy as np

# Cumulative popcounts are precomputed per block, adding 1/16 to the size of a plane.
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64

# Row `n` is the mask for the first `n` bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), 1, "little").view(
    "<u8"
)


class BitPlane:
    """Bit vector packed into `blocks`; `ones_before` counts the set bits before each block."""

    def __init__(self, bits: bytes, ones_before: bytes):
        self.blocks = np.frombuffer(bits, "<u8").reshape(-1, _BLOCK_WORDS)
        self.ones_before = np.frombuffer(ones_before, "<u4")

    @classmethod
    def pack(cls, is_set: np.ndarray) -> "BitPlane":
        """Pack a boolean array into a plane, padded so the position past the end has a block."""
        padding = _BLOCK_BITS - len(is_set) % _BLOCK_BITS
        bits = np.packbits(np.pad(is_set, (0, padding)), bitorder="little")
        popcounts = (
            np.bitwise_count(bits.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        )
        return cls(
            bits.tobytes(), (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
        )

    def unpack(self, length: int) -> np.ndarray:
        """Return the first `length` bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(self.blocks[block] & _PREFIX_MASKS[offset])
        return self.ones_before[block] + popcounts.sum(axis=-1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        positions = np.zeros(len(ranks), np.int64)
        max_position = len(self.blocks) * _BLOCK_BITS - 1
        for power in reversed(range(max_position.bit_length())):
            candidates = np.minimum(positions + (1 << power), max_position)
            candidate_ranks = (
                self.rank(candidates) if bit else candidates - self.rank(candidates)
            )
            positions = np.where(candidate_ranks <= ranks, candidates, positions)
        return positions


class WaveletMatrix:
    """Sequence of `length` unsigned integers, stored as one plane per bit."""

    def __init__(self, length: int, planes: Sequence[BitPlane]):
        self.length = length
        self.planes = planes
        self._zeros = [length - int(plane.rank(np.array(length))) for plane in planes]

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from `values`, with one plane per bit of the largest value."""
        planes = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            is_set = (values & (1 << bit)) != 0
            planes.append(BitPlane.pack(is_set))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, last plane first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, (plane, zeros) in enumerate(zip(self.planes[::-1], self._zeros[::-1])):
            is_set = plane.unpack(self.length)
            restored = np.empty_like(values)
            restored[np.flatnonzero(~is_set)] = values[:zeros]
            restored[np.flatnonzero(is_set)] = values[zeros:] | (1 << bit)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane, zeros in zip(self.planes, self._zeros):
            ones = plane.rank(positions)
            bits = plane.rank(positions + 1) - ones
            values = 2 * values + bits
            positions = np.where(bits, zeros + ones, positions - ones)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `value` in the range [`start`, `end`)."""
        low, high = self._descend(value, start, self.length if end is None else end)
        return int(high - low)

    def locate(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `value` with the given zero-based `ranks`."""
        positions = self._descend(value, 0, self.length)[0] + ranks
        for bit, (plane, zeros) in enumerate(zip(self.planes[::-1], self._zeros[::-1])):
            is_set = value >> bit & 1
            positions = plane.select(is_set, positions - is_set * zeros)
        return positions

    def _descend(self, value: int, start: int, end: int) -> np.ndarray:
        """Map occurrences of `value` in [`start`, `end`) to their range after the last plane."""
        if value >> len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for bit, plane, zeros in zip(
            reversed(range(len(self.planes))), self.planes, self._zeros
        ):
            bounds = (
                zeros + plane.rank(bounds)
                if value >> bit & 1
                else bounds - plane.rank(bounds)
            )
        return bounds

"""Hashing and grouping of NumPy arrays. All hash arithmetic wraps around at 64 bits."""

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD6E8FEB86659FD93


class RollingHash:
    """Rabin-Karp rolling hash that uses prefix sums to hash any window in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE):
        self._inverse_powers = _powers(pow(base, -1, 1 << 64), len(values) + 1)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._prefix[1:])

    def of(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Hash the window of ``width`` values at each offset in ``starts``."""
        return (
            self._prefix[starts + width] - self._prefix[starts]
        ) * self._inverse_powers[starts]


def mix_bits(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply a bijective bit mixer, so that every output bit depends on all input bits."""
    mixed = (
        values.astype(np.uint64) + np.uint64((salt + 1) * HASH_BASE % (1 << 64))
    ) * SECONDARY_HASH_BASE
    mixed ^= mixed >> 32
    mixed *= SECONDARY_HASH_BASE
    return mixed ^ (mixed >> 32)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis; empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    sums[..., non_empty_idx] = np.add.reduceat(
        values, offsets[non_empty_idx], axis=-1, dtype=dtype
    )
    return sums


def as_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)

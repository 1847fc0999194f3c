"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at once.

Plane ``b`` of a block holds bit ``b`` of 64 fingerprints, one per lane of a machine word. The
64 distance counters use the same layout, so a few bitwise operations update all of them.
"""

from collections.abc import Iterator

import numpy as np

from tillwise.llm.arrays import segment_positions

LANES = 64
PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 16_384

_ALL_LANES = np.uint64(2**64 - 1)


def find_pairs_within_radius(
    queries: np.ndarray,
    candidates: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and candidate indices of fingerprint pairs within Hamming distance ``radius``.

    Query ``i`` is compared with ``candidates[starts[i]:ends[i]]``. Yields bounded-size batches.
    """
    planes = to_bit_planes(candidates)
    block_counts = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    all_query_idx = np.repeat(np.arange(len(queries)), block_counts)
    all_block_idx = starts[all_query_idx] // LANES + segment_positions(block_counts)
    for offset in range(0, len(all_query_idx), BLOCKS_PER_BATCH):
        query_idx, block_idx = (
            x[offset : offset + BLOCKS_PER_BATCH]
            for x in (all_query_idx, all_block_idx)
        )
        lanes_before = np.maximum(starts[query_idx] - block_idx * LANES, 0).astype(
            np.uint64
        )
        lanes_after = np.maximum((block_idx + 1) * LANES - ends[query_idx], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        match_idx, lane_masks = _match_lanes(
            queries[query_idx], planes, block_idx, lane_masks, radius
        )
        rows, columns = np.nonzero(_unpack_bits(lane_masks))
        yield query_idx[match_idx[rows]], block_idx[match_idx[rows]] * LANES + columns


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints into bit planes: one row per bit, one column per block."""
    blocks = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    ).reshape(-1, LANES, 64)
    packed = np.packbits(blocks.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def _match_lanes(
    queries: np.ndarray,
    planes: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the query-block pairs with a match within ``radius``."""
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * (initial_count >> i & 1))
        for i in range(counter_width)
    ]
    match_idx = np.arange(len(queries))
    for bit in range(0, 64, 2):
        a, b = (planes[i][block_idx] ^ -(queries >> i & 1) for i in (bit, bit + 1))
        # A carry-save adder accumulates two difference planes with a single carry propagation.
        partial_sum = a ^ b
        counter_bits[0], carry = counter_bits[0] ^ partial_sum, (a & b) | (
            counter_bits[0] & partial_sum
        )
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(lane_masks)
            state = (match_idx, queries, block_idx, lane_masks, *counter_bits)
            match_idx, queries, block_idx, lane_masks, *counter_bits = (
                values[active_idx] for values in state
            )
            if not len(active_idx):
                break
    return match_idx, lane_masks


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")

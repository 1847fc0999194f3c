"""Group near-duplicates by their 64-bit SimHash fingerprints.

When split into ``m`` blocks, two fingerprints within Hamming distance ``r`` agree on at least
``m - r`` blocks. Each such combination of blocks keys one hash table, so comparing only the
fingerprints that share a key in some table misses no pairs. Identical fingerprints are
deduplicated before comparison.
"""

from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillwise.execution import broadcast_if_small
from tillwise.llm.arrays import counts_to_offsets, segment_positions
from tillwise.llm.bit_slices import find_pairs_within_radius
from tillwise.llm.components import connected_components, union_roots
from tillwise.llm.documents import filter_documents, map_slices, texts
from tillwise.llm.groups import checkpoint_and_free_shuffles, with_group_aggregates
from tillwise.llm.words import Words, join_as_bytes

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

TILE_ROWS = 8_192
ROWS_PER_KEY = 2_048
MAX_TABLES = 128


def compute_fingerprints(
    documents: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Each shingle is ``shingle_size`` words, ASCII-lowercased and hashed with XXH64. A shorter text
    is a single shingle, and a text with no words has fingerprint 0. Ties leave the bit unset.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(pc.ascii_lower(batch["text"]))
        tokens = words.vocabulary.take(words.codes)
        buffer = join_as_bytes(tokens, " ")
        offsets = counts_to_offsets(pc.binary_length(tokens).to_numpy() + 1)
        shingle_counts = np.maximum(
            words.counts - shingle_size + 1, np.sign(words.counts)
        )
        row_indices = np.repeat(np.arange(len(batch)), shingle_counts)
        starts = words.bounds[row_indices] + segment_positions(shingle_counts)
        ends = np.minimum(starts + shingle_size, words.bounds[row_indices + 1])
        spans = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter(
            (digest(buffer[start:end], SEED) for start, end in spans),
            "<u8",
            len(starts),
        )
        return {"fingerprint": _majority_bits(hashes, row_indices, shingle_counts)}

    return map_slices(
        texts(documents), fingerprint_batch, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints
    within Hamming distance ``max_distance``. Null, empty and blank texts all have fingerprint 0
    and therefore share a component.
    """
    return group_fingerprints(
        checkpoint_and_free_shuffles(compute_fingerprints(documents, shingle_size)),
        max_distance,
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``documents`` to one row per component, keeping the smallest id."""
    components = find_near_duplicates(documents, shingle_size, max_distance)
    keep_flags = components.selectExpr("doc_id", "doc_id = component_id AS kept")
    return filter_documents(documents, keep_flags, once=True)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
    rows_per_key: float = ROWS_PER_KEY,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Keys are sized so that about ``rows_per_key`` unrelated fingerprints share each one, and are
    hash-partitioned into cells. A cell with more than ``tile_rows`` rows is split into tiles, and
    each pair of tiles is processed independently to produce a spanning forest of its edges.
    Neither setting changes the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits.")
    nodes = checkpoint_and_free_shuffles(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    num_nodes = nodes.count()
    masks = lit(build_key_masks(num_nodes / rows_per_key, max_distance).view(np.int64))
    cell = pmod(xxhash64("key"), lit(2 * num_nodes // tile_rows + 1))
    keyed_nodes = (
        nodes.select("*", posexplode(masks).alias("table", "key"))
        .withColumn("key", col("fingerprint").bitwiseAND(col("key")))
        .withColumn("cell", cell)
    )
    tile_counts = keyed_nodes.groupBy("table", "cell").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    skewed_cells = broadcast_if_small(
        checkpoint_and_free_shuffles(tile_counts.filter("tiles > 1"))
    )
    num_tiles = coalesce("tiles", lit(1))
    tile_pairs = (
        keyed_nodes.join(skewed_cells, ["table", "cell"], "left")
        .withColumn("tile", pmod(xxhash64("fingerprint"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("tiles", "partner")
    )
    edges = tile_pairs.groupBy("table", "cell", "low", "high").applyInArrow(
        lambda tile_pair: _spanning_forest(tile_pair, max_distance), "a long, b long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    min_root_agg = (F.min, coalesce("root", "doc_id"))
    with_roots = fingerprints.join(roots, "doc_id", "left")
    components = with_group_aggregates(
        with_roots, ["fingerprint"], "doc_id", component_id=min_root_agg
    )
    return components.select("doc_id", "fingerprint", "component_id")


def build_key_masks(target_keys: float, max_distance: int) -> np.ndarray:
    """Return one key bitmask per table, using the fewest tables that give ``target_keys`` keys."""
    num_blocks = max_distance + 1
    while (
        2 ** (64 * (num_blocks - max_distance) / num_blocks) < target_keys
        and comb(num_blocks + 1, max_distance) <= MAX_TABLES
    ):
        num_blocks += 1
    boundaries = [64 * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return np.array(
        list(map(sum, combinations(block_masks, num_blocks - max_distance))), np.uint64
    )


def _majority_bits(
    hashes: np.ndarray, row_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, using per-byte histograms."""
    bit_lookup = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    result = np.empty((len(counts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            row_indices << 8 | values, minlength=len(counts) << 8
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(
            2 * (histogram @ bit_lookup) > counts[:, None]
        )
    return result.view("<i8").ravel()


def _spanning_forest(tile_pair: pa.Table, max_distance: int) -> pa.Table:
    order = np.argsort(tile_pair["key"].to_numpy())
    keys, fingerprints, nodes, tiles = (
        tile_pair[name].to_numpy()[order]
        for name in ("key", "fingerprint", "node", "tile")
    )
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    query_rows = np.flatnonzero(tiles == low)
    candidate_rows = np.flatnonzero(tiles == high)
    # Within one tile, only later fingerprints with the same key need to be compared.
    begin = (
        query_rows + 1
        if low == high
        else np.searchsorted(keys[candidate_rows], keys[query_rows])
    )
    end = np.searchsorted(keys[candidate_rows], keys[query_rows], side="right")
    fingerprints = fingerprints.view(np.uint64)
    roots = np.arange(len(order))
    for a, b in find_pairs_within_radius(
        fingerprints[query_rows], fingerprints[candidate_rows], begin, end, max_distance
    ):
        roots = union_roots(roots, query_rows[a], candidate_rows[b])
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, roots, nodes)
    has_parent = min_nodes[roots] != nodes
    return pa.table({"a": nodes[has_parent], "b": min_nodes[roots][has_parent]})

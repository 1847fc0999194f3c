"""Score texts with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words plus an end-of-sequence (EOS) token. All n-grams
in the training corpus are kept, with no pruning.

Orders are counted from highest to lowest, with one pass over the corpus each. Smoothing needs the
number of *distinct* left and right extensions of each n-gram. The higher-order table is already
complete by then, so each occurrence of an extension with count ``c`` is weighted by ``1 / c``.
Every statistic thus becomes a sum keyed by n-gram, and even the most frequent context is
pre-aggregated to one record per slice.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.execution import new_scratch_path
from tillwise.llm.arrays import (
    HASH_BASE,
    SECONDARY_HASH_BASE,
    RollingHash,
    counts_to_offsets,
    mix_bits,
    segment_sums,
)
from tillwise.llm.documents import map_slices, text_bytes, texts
from tillwise.llm.groups import shuffle_cleanup, ensure_deterministic
from tillwise.llm.hash_arrays import HashTable, ShardLayout, write_shards
from tillwise.llm.parcels import PARCEL_SCHEMA, BucketPartitioner
from tillwise.llm.words import Words
from tillwise.sources.versions import VersionStore

NGRAM_ORDER = 3
SHARD_BYTES = 8 * 1024 * 1024
UNIGRAM_SMOOTHING = 0.1

# Fallback discounts for counts of 0, 1, 2 and 3+, when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Table columns per n-gram: raw count; adjusted count (the number of distinct preceding tokens);
# the sum of its extensions' adjusted counts; and the number of extensions with an adjusted count
# of 1, 2 and 3+. The highest order stores only the raw count, which is also its adjusted count.
_COUNT = 0
_ADJUSTED = 1
_TOTAL = 2
_KINDS = slice(3, 6)
_NUM_STATISTICS = 6

_SHARD_SCHEMA = "shard long, content binary, sums array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramTable:
    """Metadata for one order's table: its folder, number of statistics per n-gram, and totals.

    ``counts_of_counts`` holds the number of n-grams with an adjusted count of 1, 2, 3, 4 and 5+.
    """

    folder: str
    width: int
    count: int
    adjusted: int
    counts_of_counts: Sequence[int]

    def discounts(self) -> np.ndarray:
        """Return discounts for adjusted counts 0, 1, 2 and 3+, freeing mass for unseen n-grams."""
        n = self.counts_of_counts
        if not all(n[:4]):
            return np.array(DEFAULT_DISCOUNTS)
        ratio = n[0] / (n[0] + 2 * n[1])
        estimates = [k - (k + 1) * ratio * n[k] / n[k - 1] for k in (1, 2, 3)]
        return np.array([0.0, *estimates] if min(estimates) > 0 else DEFAULT_DISCOUNTS)


class LanguageModel:
    """An n-gram model stored under ``path``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        versions = VersionStore(spark, path)
        manifest = versions.require()
        self.path = path
        self._layout = ShardLayout(manifest["shard_bits"])
        self._levels = [NgramTable(**table_meta) for table_meta in manifest["levels"]]
        self._tables = [
            HashTable(
                spark,
                versions.locate(table_meta.folder),
                self._layout,
                table_meta.width,
            )
            for table_meta in self._levels
        ]
        self.train_tokens = self._levels[0].count
        self.vocabulary_size = sum(self._levels[0].counts_of_counts)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        path: str | None = None,
        order: int = NGRAM_ORDER,
        shard_bytes: int = SHARD_BYTES,
    ) -> "LanguageModel":
        """Fit on all ``documents`` and save the model, by default in the checkpoint directory.

        There is at least one shard per ``shard_bytes`` of text. Null or empty text contributes
        only its EOS token, and rows are not deduplicated. A model fitted on an empty corpus
        contains only the unknown token and assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = documents.sparkSession
        corpus_df = ensure_deterministic(texts(documents))
        versions = VersionStore(
            spark, path or new_scratch_path(spark, "language-model")
        )
        layout = ShardLayout((text_bytes(corpus_df) // shard_bytes).bit_length())
        manifest_entries, higher_order_table = [], None
        for length in range(order, 0, -1):
            folder = versions.new_folder()
            width = _NUM_STATISTICS if higher_order_table else 1
            partitioner = BucketPartitioner(1 << layout.shard_bits, _record_type(width))
            mapper = partial(
                _partition_ngram_stats,
                length=length,
                layout=layout,
                longer=higher_order_table,
                buckets=partitioner,
            )
            packed_df = map_slices(corpus_df, mapper, PARCEL_SCHEMA)
            shards_df = partitioner.reduce(
                packed_df,
                partial(_build_shard, layout=layout, width=width),
                _SHARD_SCHEMA,
            )
            table_meta = NgramTable(
                folder, width, *_store(shards_df, versions.locate(folder))
            )
            higher_order_table = HashTable(
                spark, versions.locate(folder), layout, width
            )
            manifest_entries.insert(0, asdict(table_meta))
        versions.publish({"shard_bits": layout.shard_bits, "levels": manifest_entries})
        return cls(spark, versions.path)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, log10 ``score`` and ``perplexity`` per row.

        ``unigram_score`` is the log10 probability under an additively smoothed unigram model.
        Null or empty text is scored as a single EOS token. No shuffle is required.
        """
        scores_df = map_slices(texts(documents), self._score, _SCORE_SCHEMA)
        return scores_df.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )

    def _score(self, part: pa.RecordBatch) -> dict:
        tokens = _Tokens(part["text"], self._layout)
        unigrams = self._levels[0]
        n_outcomes = self.vocabulary_size + 1
        probs = np.full(tokens.size, 1 / n_outcomes)
        # Each context's total count and the mass freed by discounting, indexed by the next token.
        context_totals = np.full(tokens.size + 1, float(unigrams.adjusted))
        backoff_mass = np.full_like(
            context_totals,
            unigrams.discounts()[[1, 2, 3, 3, 3]] @ unigrams.counts_of_counts,
        )
        for length, (table_meta, table) in enumerate(
            zip(self._levels, self._tables), 1
        ):
            ends, addresses, inverse = tokens.ngrams(length)
            stats = table.look_up(addresses)
            discounts = table_meta.discounts()
            adjusted = _get_adjusted_counts(stats)
            discounted = (
                adjusted - discounts[np.minimum(adjusted, 3).astype(np.int64)]
            )[inverse]
            lower_order_probs = probs[ends]
            totals = context_totals[ends]
            interpolated = (
                discounted + backoff_mass[ends] * lower_order_probs
            ) / np.maximum(totals, 1)
            probs[ends] = np.where(totals > 0, interpolated, lower_order_probs)
            if length == 1:
                unigram_counts = stats[:, _COUNT][inverse]
            if length < len(self._levels):
                context_totals[ends + 1] = stats[:, _TOTAL][inverse]
                backoff_mass[ends + 1] = (
                    stats[:, _KINDS] @ self._levels[length].discounts()[1:]
                )[inverse]
        unigram_probs = (unigram_counts + UNIGRAM_SMOOTHING) / (
            unigrams.count + UNIGRAM_SMOOTHING * n_outcomes
        )
        return {
            "n_tokens": np.diff(tokens.bounds) - 1,
            "n_known": tokens.totals(unigram_counts > 0),
            "unigram_score": tokens.totals(np.log10(unigram_probs)),
            "score": tokens.totals(np.log10(probs)),
        }


class _Tokens:
    """The concatenated tokens of a slice, with each text wrapped in BOS and EOS tokens."""

    def __init__(self, strings: pa.Array, layout: ShardLayout):
        words = Words(pc.ascii_lower(strings))
        self.bounds = counts_to_offsets(words.counts + 2)
        self.size = self.bounds[-1]
        self.places = np.arange(self.size) - np.repeat(
            self.bounds[:-1], words.counts + 2
        )
        hashes = np.where(
            self.places == 0,
            *mix_bits(np.array([HASH_BASE, SECONDARY_HASH_BASE], np.uint64)),
        )
        hashes[np.arange(len(words.codes)) + 2 * words.owners() + 1] = words.hashes()
        self._rolling = RollingHash(hashes)
        self._layout = layout

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-grams' end positions, sorted unique addresses and inverse indices."""
        ends = np.flatnonzero(self.places >= length - 1)
        hashes = mix_bits(self._rolling.of(ends - length + 1, length))
        return ends, *np.unique(self._layout.addresses(hashes), return_inverse=True)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, excluding the BOS token, which is never predicted."""
        return segment_sums(values * (self.places > 0), self.bounds)


def _get_adjusted_counts(stats: np.ndarray) -> np.ndarray:
    return stats[:, _ADJUSTED if stats.shape[1] > 1 else _COUNT]


def _record_type(width: int) -> np.dtype:
    return np.dtype(
        [("address", "<u8"), ("count", "<u4"), ("shares", "<f4", (width - 1,))]
    )


def _partition_ngram_stats(
    part: pa.RecordBatch,
    length: int,
    layout: ShardLayout,
    longer: HashTable | None,
    buckets: BucketPartitioner,
) -> dict:
    """Compute partial n-gram statistics for one slice and partition them by shard."""
    tokens = _Tokens(part["text"], layout)
    ends, addresses, inverse = tokens.ngrams(length)
    records = np.empty(len(addresses), _record_type(_NUM_STATISTICS if longer else 1))
    records["address"] = addresses
    token_weights = (tokens.places > 0).astype(float)
    records["count"] = np.bincount(inverse, token_weights[ends])
    if longer:
        higher_ends, higher_addresses, higher_inverse = tokens.ngrams(length + 1)
        stats = longer.look_up(higher_addresses)
        if not stats[:, _COUNT].all():
            raise RuntimeError(
                "The documents changed while their n-grams were being counted."
            )
        extension_weights = 1 / stats[:, _COUNT][higher_inverse]
        adjusted = _get_adjusted_counts(stats)[higher_inverse]
        # An n-gram at the start of a text has no preceding token, so it keeps its raw count.
        token_weights[higher_ends] = extension_weights
        records["shares"][:, 0] = np.bincount(inverse, token_weights[ends])
        end_to_ngram = np.empty(tokens.size, np.int64)
        end_to_ngram[ends] = inverse
        context_idx = end_to_ngram[higher_ends - 1]
        for column, value in enumerate(
            (adjusted, adjusted == 1, adjusted == 2, adjusted > 2), 1
        ):
            records["shares"][:, column] = np.bincount(
                context_idx, value * extension_weights, len(addresses)
            )
    return buckets.pack(layout.shards(addresses), records)


def _build_shard(
    shard: int, loads: Iterator[np.ndarray], layout: ShardLayout, width: int
) -> Iterator[dict]:
    """Aggregate a shard's records and yield its serialized content and partial table totals."""
    addresses, sums = np.empty(0, np.uint64), [np.empty(0)] * width
    for batch in loads:
        merged = np.concatenate([addresses, batch["address"]])
        addresses, inverse = np.unique(merged, return_inverse=True)
        column_pairs = zip(sums, [batch["count"], *batch["shares"].T])
        sums = [np.bincount(inverse, np.concatenate(values)) for values in column_pairs]
    counts = np.array([np.rint(values).astype(np.uint64) for values in sums])
    adjusted = _get_adjusted_counts(counts.T).astype(np.int64)
    counts_of_counts = np.bincount(np.minimum(adjusted, 5), minlength=6)[1:]
    summary = [
        int(counts[_COUNT].sum()),
        int(adjusted.sum()),
        *counts_of_counts.tolist(),
    ]
    yield {
        "shard": [shard],
        "content": [layout.serialize(addresses, counts)],
        "sums": [summary],
    }


def _store(shards_df: DataFrame, folder: str) -> tuple[int, int, list[int]]:
    """Write the shards and return the totals for their ``NgramTable``."""
    observation = Observation()
    totals = [F.sum(col("sums")[i]).alias(str(i)) for i in range(7)]
    with shuffle_cleanup(shards_df.sparkSession):
        write_shards(shards_df.observe(observation, *totals), folder)
    count, adjusted, *counts_of_counts = (
        observation.get[str(i)] or 0 for i in range(len(totals))
    )
    return count, adjusted, counts_of_counts

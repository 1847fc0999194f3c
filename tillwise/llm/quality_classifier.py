"""Train a document quality classifier with weak supervision.

Overlapping heuristic labelling functions vote on each document. A label model weights the votes by
estimated accuracy, and its probabilistic labels train a linear scorer on hashed text features.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, exists, expr, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwise.llm.arrays import RollingHash, as_list_array, mix_bits, run_offsets
from tillwise.llm.documents import id_hash, map_slices, texts
from tillwise.llm.groups import checkpoint_and_free_shuffles
from tillwise.llm.hashed_weights import load_weights, save_weights
from tillwise.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from tillwise.llm.text_statistics import ratio, compute_text_statistics
from tillwise.llm.words import Characters, Words, hash_strings

FEATURE_BITS = 16
MAX_TRAINING_DOCUMENTS = 20_000
TRAINING_DOCUMENTS_PER_TASK = 2_500


def build_heuristic_labellers() -> dict[str, Column]:
    """Build labelling functions over the text statistics. Each abstains between its thresholds."""
    n_words = col("n_words")

    def vote(is_good: Column, is_bad: Column, min_words: int = 1) -> Column:
        label = when(n_words < min_words, ABSTAIN).when(is_bad, BAD).when(is_good, GOOD)
        return label.otherwise(ABSTAIN)

    def vote_on_ratio(
        value: Column, good_below: float, bad_above: float, min_words: int = 1
    ) -> Column:
        return vote(value < good_below, value > bad_above, min_words)

    avg_word_len = ratio("word_chars", "n_words")
    avg_sentence_len = ratio("n_words", "n_sentences")
    n_distinct = col("n_distinct_words")
    return {
        "symbols": vote_on_ratio(ratio("n_symbols", "n_words"), 0.02, 0.1),
        "letterless_words": vote_on_ratio(
            ratio("n_letterless_words", "n_words"), 0.05, 0.2, 5
        ),
        "non_letters": vote_on_ratio(
            1 - ratio("n_letters", "word_chars"), 0.08, 0.2, 5
        ),
        "capitals": vote_on_ratio(ratio("n_capitals", "n_letters"), 0.15, 0.4, 5),
        "word_length": vote(
            avg_word_len.between(4, 6.5), ~avg_word_len.between(3, 7), 20
        ),
        "sentence_length": vote(
            avg_sentence_len.between(4, 40), ~avg_sentence_len.between(2, 100), 20
        ),
        "repeated_words": vote_on_ratio(
            ratio("n_repeat_words", "n_words"), 0.1, 0.3, 20
        ),
        "doubled_words": vote_on_ratio(
            ratio("n_doubled_words", "n_words"), 0.05, 0.3, 5
        ),
        "duplicate_lines": vote_on_ratio(ratio("n_dup_lines", "n_lines"), 0.1, 0.4, 20),
        "top_word": vote_on_ratio(ratio("n_top_word", "n_words"), 0.12, 0.25, 20),
        "variety": vote(
            n_distinct > F.pow(n_words, 0.9), n_distinct < F.pow(n_words, 0.75), 20
        ),
    }


def generate_weak_labels(
    documents: DataFrame, labellers: Mapping[str, Column] | None = None
) -> tuple[DataFrame, LabelModel]:
    """Return each row's ``doc_id``, ``votes`` and ``posterior``, plus the fitted label model.

    ``labellers`` are expressions over the text statistics that return 1, -1 or 0 (abstain). All
    default labellers abstain on text with no words, so its posterior is the good-class prior.
    """
    labellers = labellers or build_heuristic_labellers()
    votes = array(*labellers.values()).cast("array<tinyint>").alias("votes")
    votes_df = checkpoint_and_free_shuffles(
        compute_text_statistics(documents).select("doc_id", votes)
    )
    model = LabelModel.fit(votes_df.where(_has_vote()), len(labellers))
    return votes_df.withColumn("posterior", model.posterior()), model


@dataclass(frozen=True)
class QualityScorer:
    """Logistic regression on the frequencies of hashed words, word shapes and repetitions."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels_df: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
    ) -> "QualityScorer":
        """Fit to the ``posterior`` of up to ``max_documents``, sampled by ``doc_id`` hash."""
        candidates_df = labels_df.where(
            id_hash() * labels_df.count() <= 2 * max_documents
        )
        posteriors_df = candidates_df.groupBy("doc_id").agg(
            avg("posterior").alias("posterior")
        )
        sampled_labels_df = checkpoint_and_free_shuffles(
            posteriors_df.orderBy(id_hash(), "doc_id").limit(max_documents)
        )
        if not (n_samples := sampled_labels_df.count()):
            return cls(np.zeros(1 << FEATURE_BITS), 0.0)
        schema = StructType().add("posterior", "double").add("features", VectorUDT())
        sample_df = texts(documents).join(broadcast(sampled_labels_df), "doc_id")
        repartitioned_df = sample_df.repartition(
            n_samples // TRAINING_DOCUMENTS_PER_TASK + 1
        )
        weighted_labels = expr(
            "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
        )
        train_df = checkpoint_and_free_shuffles(
            map_slices(repartitioned_df, _build_sparse_vectors, schema)
        ).select("features", weighted_labels)
        # The L1 penalty keeps the model from overfitting to the many rare words.
        model = LogisticRegression(
            weightCol="weight",
            regParam=0.005,
            elasticNetParam=0.5,
            maxIter=30,
            tol=1e-4,
        ).fit(train_df)
        return cls(model.coefficients.toArray(), model.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path``."""
        save_weights(spark, path, self.weights, {"intercept": self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityScorer":
        """Load the latest model version published at ``path``."""
        weights, metadata = load_weights(spark, path)
        return cls(weights, metadata["intercept"])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``: P(good), or 0 if the text has no words."""

        def score_batch(part: pa.RecordBatch) -> dict:
            words = Words(part["text"])
            weight_sums = words.totals(
                sum(self.weights[features] for features in _features(words))
            )
            logits = self.intercept + weight_sums / np.maximum(words.counts, 1)
            return {
                "score": np.where(words.counts > 0, (1 + np.tanh(logits / 2)) / 2, 0.0)
            }

        return map_slices(texts(documents), score_batch, "doc_id long, score double")


def classify_quality(
    documents: DataFrame,
    threshold: float = 0.5,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, label model ``posterior``, quality ``score`` and ``kept`` flag.

    Weak labels are generated for all documents, and the scorer is trained on up to
    ``max_documents`` of those that received a vote. Null or empty text scores 0 and is not kept.
    """
    labels_df, _ = generate_weak_labels(documents)
    scores_df = QualityScorer.fit(
        documents, labels_df.where(_has_vote()), max_documents
    ).score(documents)
    posteriors_df = labels_df.groupBy("doc_id").agg(
        F.max("posterior").alias("posterior")
    )
    meets_threshold = (col("score") >= threshold).alias("kept")
    return scores_df.join(posteriors_df, "doc_id").select(
        "doc_id", "score", meets_threshold, "posterior"
    )


def _has_vote() -> Column:
    return exists("votes", lambda vote: vote != ABSTAIN)


def _features(words: Words) -> list[np.ndarray]:
    """Return hashed features per word: lowercase form, shape, shape bigram and repetition."""
    doc_idx = words.owners()
    shapes = _encode_word_shapes(words.vocabulary)[words.codes]
    doc_word_hashes = mix_bits(words.codes_by_text())
    prev_shapes = np.where(np.roll(doc_idx, 1) == doc_idx, np.roll(shapes, 1), 0)
    prev_shapes[:1] = 0

    repetition = np.zeros(len(doc_idx), np.int64)
    repetition[1:] += doc_word_hashes[1:] == doc_word_hashes[:-1]
    repetition[2:] += 2 * (doc_word_hashes[2:] == doc_word_hashes[:-2])
    starts = words.window_starts(3)
    trigram_hashes = RollingHash(doc_word_hashes).of(starts, 3)
    order = np.argsort(trigram_hashes)
    trigram_counts = np.diff(run_offsets(trigram_hashes[order]))
    repetition[starts[order]] += 4 * np.repeat(
        np.minimum(trigram_counts - 1, 3), trigram_counts
    )

    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    feature_groups = (word_hashes, shapes, shapes << 32 | prev_shapes, repetition)
    return [
        (mix_bits(values, i) >> (64 - FEATURE_BITS)).astype(np.int64)
        for i, values in enumerate(feature_groups)
    ]


def _encode_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode the classes of a word's first and last two characters ('Aa.', 'a##') as an integer."""

    def classify_char(character: str) -> int:
        if character.isalpha():
            return 1 + character.isupper()
        return (
            3
            if character.isdigit()
            else 4 if character in ".,;:" else 5 + (character in "!?")
        )

    characters = Characters(vocabulary)
    classes = characters.classify(classify_char)
    first = characters.bounds[:-1]
    last = characters.bounds[1:] - 1
    return (
        classes[first] << 6 | classes[np.maximum(last - 1, first)] << 3 | classes[last]
    )


def _build_sparse_vectors(part: pa.RecordBatch) -> dict:
    """Build each text's feature frequency vector in MLlib's sparse vector format."""
    words = Words(part["text"])
    doc_prefixes = words.owners() << FEATURE_BITS
    keys = np.sort(
        np.concatenate([doc_prefixes | features for features in _features(words)])
    )
    runs = run_offsets(keys)
    rows, columns = np.divmod(keys[runs[:-1]], 1 << FEATURE_BITS)
    row_offsets = np.searchsorted(rows, np.arange(len(part) + 1))
    fields = [
        np.zeros(len(part), np.int8),
        np.full(len(part), 1 << FEATURE_BITS, np.int32),
        as_list_array(columns.astype(np.int32), row_offsets),
        as_list_array(np.diff(runs) / words.counts[rows], row_offsets),
    ]
    vector_type = to_arrow_type(VectorUDT())
    return {
        "features": pa.StructArray.from_arrays(fields, vector_type.names).cast(
            vector_type
        )
    }

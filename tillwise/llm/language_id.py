"""Word-level language identification, with support for code-switched text.

A conditional random field (CRF) scores each word on affix, character n-gram and lexicon features,
and each adjacent pair on learned transition weights. Only document-level labels are available, so
it is trained on synthetic code-switched sequences built by splicing passages together.
"""

import string
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillwise.llm import crf
from tillwise.llm.arrays import RollingHash, as_list_array, mix_bits, run_offsets
from tillwise.llm.documents import SPACE, id_hash, map_slices, texts
from tillwise.llm.groups import checkpoint_and_free_shuffles
from tillwise.llm.hashed_weights import load_weights, save_weights
from tillwise.llm.words import Characters, Words

UNDETERMINED = "und"

FEATURE_BITS = 18
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (3, 4, 5)
LEXICON_WORDS = 500

# Training sample limits: maximum passages per language and maximum words per passage.
PASSAGES_PER_LANGUAGE = 1_000
PASSAGE_WORDS = 32
MAX_LANGUAGES = 250
MEAN_WORDS_BETWEEN_SWITCHES = 12

_SCHEMA = "doc_id long, lang string, score double, spans array<struct<start:long,end:long,lang:string>>"


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF tagger. ``lexicon`` maps each frequent word to the ID of its language set."""

    languages: tuple[str, ...]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_passages: int = PASSAGES_PER_LANGUAGE,
        seed: int = 0,
    ) -> "LanguageTagger":
        """Train on up to ``max_passages`` per language, hash-sampled from anywhere in the texts.

        Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model labels
        every text as undetermined. Every task holds the weights in memory, so more than
        ``MAX_LANGUAGES`` languages raises ``ValueError``.
        """
        sample = _sample_passages(documents, max_passages)
        languages = tuple(sorted({lang for lang, _ in sample})) or (UNDETERMINED,)
        labelled = [
            (word, languages.index(lang))
            for lang, text in sample
            for word in text.split()
        ]
        tokens = pa.array([word for word, _ in labelled], pa.string())
        labels = np.array([label for _, label in labelled], np.int64)
        lexicon = _build_lexicon(_normalize_words(tokens).to_pylist(), labels.tolist())

        rng = np.random.default_rng(seed)
        segment_ids = np.cumsum(
            rng.random(len(labels)) < 1 / MEAN_WORDS_BETWEEN_SWITCHES
        )
        permutation = np.argsort(mix_bits(segment_ids, seed), kind="stable")
        features, _ = _features(Words(tokens.take(permutation)), lexicon)
        is_start = np.arange(len(labels)) % crf.STRETCH == 0
        shape = len(languages), 1 << FEATURE_BITS
        return cls(
            languages, lexicon, *crf.fit(features, labels[permutation], is_start, shape)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model at ``path``."""
        metadata = {
            "languages": self.languages,
            "lexicon": self.lexicon,
            "transitions": self.transitions.tolist(),
        }
        save_weights(spark, path, self.weights, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageTagger":
        """Load the latest model version published at ``path``."""
        weights, metadata = load_weights(spark, path)
        transitions = np.array(metadata["transitions"])
        return cls(
            tuple(metadata["languages"]), metadata["lexicon"], weights, transitions
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, dominant ``lang``, ``score`` and monolingual ``spans``.

        The score is the expected fraction of words in the dominant language, counting only words
        that contain a letter. Ties are broken by language name. Spans are zero-based, end-exclusive
        word ranges. Text with no letters, including null or empty text, is labelled ``und`` with
        score 0 and no spans.
        """
        return map_slices(texts(documents), self._tag, _SCHEMA)

    def _tag(self, batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        features, has_letter = _features(words, self.lexicon)
        doc_idx = words.owners()
        is_start = np.diff(doc_idx, prepend=-1) > 0
        marginals = crf.marginals(
            features.scores(self.weights), self.transitions, is_start
        )
        n_alpha_words = words.totals(has_letter)
        lang_scores = words.totals(marginals * has_letter) / np.maximum(
            n_alpha_words, 1
        )

        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        runs = run_offsets(doc_idx * len(names) + labels)
        starts, ends = (
            bounds[n_alpha_words[doc_idx[runs[:-1]]] > 0]
            for bounds in (runs[:-1], runs[1:])
        )
        offsets = words.bounds[doc_idx[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - offsets, ends - offsets, names.take(labels[starts])],
            ["start", "end", "lang"],
        )
        return {
            "lang": names.take(
                np.where(n_alpha_words > 0, lang_scores.argmax(axis=0), len(names) - 1)
            ),
            "score": np.minimum(lang_scores.max(axis=0), 1),
            "spans": as_list_array(
                spans, np.searchsorted(doc_idx[starts], np.arange(len(batch) + 1))
            ),
        }


def _sample_passages(documents: DataFrame, max_passages: int) -> list[tuple[str, str]]:
    """Sample passages per language, oversampling by hash to avoid a full sort or collect."""
    has_letter = col("text").rlike(r"\p{L}")
    labelled_df = texts(documents, "lang").filter(col("lang").isNotNull() & has_letter)
    lang_counts_df = checkpoint_and_free_shuffles(labelled_df.groupBy("lang").count())
    if lang_counts_df.count() > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages."
        )

    def with_sample_key(passage: Column, index: Column) -> Column:
        return struct(xxhash64("doc_id", index).alias("lot"), passage.alias("text"))

    passages_per_doc = 2 * max_passages / col("count")
    pattern = lit(rf"(?:[^ ]{{1,40}}+ ?){{1,{PASSAGE_WORDS}}}")
    passages = regexp_extract_all(regexp_replace("text", f"{SPACE}+", " "), pattern, 0)
    sampled = F.slice(
        sort_array(transform(passages, with_sample_key)),
        1,
        ceil(passages_per_doc).cast("int"),
    )
    candidates_df = (
        labelled_df.join(broadcast(lang_counts_df), "lang")
        .filter(id_hash() <= passages_per_doc)
        .select("lang", inline(sampled))
        .filter(has_letter)
        .distinct()
    )
    by_language = groupby(sorted(candidates_df.collect()), itemgetter("lang"))
    return [
        (lang, row.text)
        for lang, rows in by_language
        for row in islice(rows, max_passages)
    ]


def _normalize_words(tokens: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(tokens), string.punctuation)


def _build_lexicon(tokens: list[str], labels: list[int]) -> dict[str, int]:
    counts_by_label = defaultdict(Counter)
    labels_by_word = defaultdict(tuple)
    set_ids = {}
    for word, label in zip(tokens, labels):
        counts_by_label[label][word] += 1
    for label, counter in counts_by_label.items():
        for word, count in counter.most_common(LEXICON_WORDS):
            if count > 2:
                labels_by_word[word] += (label,)
    return {
        word: set_ids.setdefault(label_set, len(set_ids))
        for word, label_set in labels_by_word.items()
    }


def _features(words: Words, lexicon: dict[str, int]) -> tuple[crf.Features, np.ndarray]:
    """Return CRF features and a has-letter mask. Words without letters are tagged from context."""
    normalized = _normalize_words(words.vocabulary)
    # Pad each word with spaces so that n-grams capture word boundaries.
    characters = Characters(pc.binary_join_element_wise("", normalized, "", " "))
    has_letter = characters.count(str.isalpha) > 0
    rolling_hash = RollingHash(characters.points.astype(np.uint64))
    word_starts = characters.bounds[:-1]
    word_ends = characters.bounds[1:]
    char_to_word = np.repeat(np.arange(len(normalized)), characters.counts)
    remaining_chars = np.repeat(
        np.where(has_letter, word_ends, 0), characters.counts
    ) - np.arange(len(char_to_word))

    feature_groups = []
    for length in NGRAM_LENGTHS:
        starts = np.flatnonzero(remaining_chars >= length)
        feature_groups.append((char_to_word[starts], rolling_hash.of(starts, length)))
    for length in AFFIX_LENGTHS:
        word_idx = np.flatnonzero(has_letter & (characters.counts >= length + 2))
        feature_groups.append(
            (word_idx, rolling_hash.of(word_starts[word_idx] + 1, length))
        )
        feature_groups.append(
            (word_idx, rolling_hash.of(word_ends[word_idx] - 1 - length, length))
        )
    lexicon_idx = (
        pc.index_in(normalized, pa.array(lexicon, pa.string())).fill_null(-1).to_numpy()
    )
    word_idx = np.flatnonzero(has_letter & (lexicon_idx >= 0))
    feature_groups.append(
        (word_idx, np.array(list(lexicon.values()), np.int64)[lexicon_idx[word_idx]])
    )

    hashed = [
        mix_bits(values, i) >> (64 - FEATURE_BITS)
        for i, (_, values) in enumerate(feature_groups)
    ]
    word_idx = np.concatenate([word_idx for word_idx, _ in feature_groups])
    features = crf.Features(
        word_idx, np.concatenate(hashed).view(np.int64), words.codes
    )
    return features, has_letter[words.codes]

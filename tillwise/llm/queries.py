"""Jobs that run each operator on the ``documents`` table with its default settings.

These jobs report on every document, with digests in place of long texts and lists of ids, so
that two runs are easy to compare. The operators themselves return the texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tillwise.llm import bpe, exact_dedup, packing, secret_scan, simhash, substrings
from tillwise.llm.documents import WORD, is_in_first_fold, read_documents
from tillwise.llm.language_id import LanguageTagger
from tillwise.llm.language_model import LanguageModel
from tillwise.llm.quality_classifier import classify_quality
from tillwise.llm.quality_rules import evaluate_quality


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining words."""
    deduplicated = substrings.remove_repeated_passages(read_documents(spark, data_dir))
    remaining_words = array_join(regexp_extract_all("text", lit(WORD), 0), " ")
    digest = sha2(remaining_words, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each text, then hash the token ids and the decoded text."""
    tokenizer = bpe.Tokenizer(vocabulary)
    decoded = bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer), tokenizer
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = packing.pack(read_documents(spark, data_dir), bpe.Tokenizer(vocabulary))
    return packing.with_checksum(pieces).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical texts and identify the document to keep from each group."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it passes the rules for its language and source."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language tagger on 80% of the documents and predict every document's language."""
    documents = read_documents(spark, data_dir)
    is_held_out = is_in_first_fold(5)
    predictions = LanguageTagger.fit(documents.filter(~is_held_out)).identify(documents)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        size("spans").cast("long").alias("n_spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each text's secret spans; count and hash the full matches of the three base rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return secret_scan.scan_secrets(
        read_documents(spark, data_dir), whole_matches=base_kinds
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a weakly supervised classifier trained on heuristic votes."""
    return classify_quality(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram language model on 90% of the documents and score every document."""
    documents = read_documents(spark, data_dir)
    is_held_out = is_in_first_fold(10)
    model = LanguageModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )

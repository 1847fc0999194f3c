"""Filter out documents whose text statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    log1p,
    sqrt,
    to_json,
    when,
)

from tillwise.execution import broadcast_if_small
from tillwise.llm.documents import filter_documents
from tillwise.llm.groups import checkpoint_and_free_shuffles
from tillwise.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from tillwise.llm.text_statistics import COUNTS, ratio, compute_text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_GLOBAL_GROUP_KEY = "*"


def evaluate_quality(
    documents: DataFrame,
    support: float = 0.6,
    level: float = 0.9999,
    min_group: int = 50,
) -> DataFrame:
    """Return each row's text statistics, ``base_failed``, robust ``distance`` and ``kept`` flag.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` percent repeated words. The remaining documents are
    used to fit a minimum covariance determinant (MCD) model per ``lang`` and ``source``, with null
    treated as a regular group value. A document is kept if its Mahalanobis distance is within the
    threshold that covers a fraction ``level`` of a normal distribution.

    Groups with fewer than ``min_group`` such documents are too small for a reliable estimate and
    fall back to a global model fitted on the whole corpus.
    """
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    statistics = checkpoint_and_free_shuffles(
        compute_text_statistics(documents, "lang", "source")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("group", to_json(array("lang", "source")))
        .withColumns(features := _scaled_features())
        .drop("lang", "source")
    )
    group_sizes = checkpoint_and_free_shuffles(
        statistics.filter("NOT base_failed").groupBy("group").count()
    )
    with_group_size = statistics.join(broadcast_if_small(group_sizes), "group", "left")
    group_model_key = when(col("count") >= min_group, col("group"))
    model_keys = [group_model_key]
    if not group_sizes.filter(col("count") < min_group).isEmpty():
        model_keys.append(lit(_GLOBAL_GROUP_KEY))
    model_key = explode(array_compact(array(*model_keys))).alias("model")
    vectors = with_group_size.filter("NOT base_failed").select(
        model_key, "doc_id", *features
    )
    # Range partitioning balances partitions and colocates each group's rows, so each fitting step
    # shuffles little more than one partial sum per distance bin.
    partitioned = checkpoint_and_free_shuffles(
        vectors.repartitionByRange("model", "doc_id").drop("doc_id")
    )
    estimates = fit_mcd(partitioned, list(features), support)

    distance = when(
        ~col("base_failed"), sqrt(squared_mahalanobis_distance(list(features)))
    )
    threshold = chi_square_quantile(level, len(features)) ** 0.5
    return (
        with_group_size.withColumn(
            "model", coalesce(group_model_key, lit(_GLOBAL_GROUP_KEY))
        )
        .join(broadcast_if_small(estimates), "model", "left")
        .select("doc_id", "version", *COUNTS, "base_failed", distance.alias("distance"))
        .withColumn("kept", coalesce(col("distance") <= threshold, lit(False)))
    )


def drop_low_quality(documents: DataFrame, **settings: float) -> DataFrame:
    """Return the rows of ``documents`` that pass ``evaluate_quality`` with the given settings."""
    return filter_documents(documents, evaluate_quality(documents, **settings))


def _scaled_features() -> dict[str, Column]:
    """Return variance-stabilized (log or square root) features, scaled by their minimum spread.

    Most texts have no symbols or duplicate lines, so the observed spread would often be 0.
    """
    return {
        "word_length": log1p(ratio("word_chars", "n_words")) / 0.08,
        "symbols": sqrt(log1p(ratio("n_symbols", "n_words"))) / 0.06,
        "non_letters": sqrt(1 - ratio("n_letters", "word_chars")) / 0.1,
        "capitals": sqrt(ratio("n_capitals", "word_chars")) / 0.08,
        "duplicate_lines": sqrt(ratio("n_dup_lines", "n_lines")) / 0.2,
        "repeated_words": sqrt(ratio("n_repeat_words", "n_words")) / 0.2,
        "doubled_words": sqrt(ratio("n_doubled_words", "n_words")) / 0.1,
    }

"""Prepare a corpus for training: filter, deduplicate, redact secrets and pack sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py tables/ out/

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the
last return documents; the last returns the segments of the packed sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import packing
from tillwise.llm.bpe import Tokenizer
from tillwise.llm.documents import read_documents
from tillwise.llm.exact_dedup import drop_exact_duplicates
from tillwise.llm.quality_rules import drop_low_quality
from tillwise.llm.secret_scan import redact_secrets
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.plans.common import JobOutputs
from tillwise.session import get_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace detected secrets with a redaction marker without dropping their documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per segment."""
    return packing.with_checksum(packing.pack(docs, Tokenizer()))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed segments.

    Each stage's result is published as Parquet under ``output_dir``, by default a new directory in
    ``spark.checkpoint.dir``, and the next stage reads it from there.
    """
    outputs = JobOutputs(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.publish(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.output)

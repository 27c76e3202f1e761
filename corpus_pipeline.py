"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage processes the full output of the previous
one. Results are materialized in the shared directory between stages, so losing an executor only reruns its own
tasks. All stages except the last return complete input rows, including extra columns. Empty input produces empty
output, and each stage documents how it handles nulls and duplicate rows.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from shelflens.llm.exact_dedup import drop_exact_duplicates
from shelflens.llm.mixing import plan_mix, with_sequence
from shelflens.llm.queries import (
    CURRICULUM,
    encode_and_decode,
    read_corpus_table,
    training_labels,
)
from shelflens.llm.simhash import drop_near_duplicates
from shelflens.llm.toxicity import drop_toxic, train_classifier
from shelflens.session import build_session
from shelflens.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic for their language by a model trained on the labelled documents in ``sf_dir``.

    Null, empty and blank texts are scored as having no words, and long texts are scored in full. A null language is
    treated as a separate language. Duplicate rows get the same prediction, and rows with a duplicate or null id are
    each scored on their own text.
    """
    train_labels, calibration_labels = training_labels(spark, sf_dir)
    return drop_toxic(
        docs,
        train_classifier(read_corpus_table(spark, sf_dir), train_labels),
        calibration_labels,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace differences. Null, empty and blank texts form one group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 2.

    Texts without words form one cluster, and duplicate rows are kept once. A row with a null id is kept only if all
    ids in its cluster are null.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to meet its source's target, and arrange the rows in training order.

    A null source is treated as a separate source, and ordering ties are broken by source. Texts without words don't
    count toward any target, so they are never sampled. Duplicate rows and null ids get no special handling.
    """
    return plan_mix(docs, CURRICULUM, budget=1.5, max_epochs=2).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids (none for a null text), with digests to verify the decoding round trip.

    ``sequence`` is the row's zero-based position in the training order; a document sampled twice has two positions.
    """
    return encode_and_decode(with_sequence(docs), keep=["sequence"])


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data, output = sys.argv[1:]
    run(build_session(), data).write.parquet(output)

"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm import bpe
from shelflens.llm.corpus import assign_fold, resolve_tokenizer_path
from shelflens.llm.embedding_dedup import mark_embedding_duplicates
from shelflens.llm.exact_dedup import mark_exact_duplicates
from shelflens.llm.lm_scoring import read_vocabulary, score_documents
from shelflens.llm.mixing import plan_mix
from shelflens.llm.quality import evaluate_quality
from shelflens.llm.simhash import simhash_groups
from shelflens.llm.substring_dedup import remove_repeated_passages
from shelflens.llm.token_shards import read_token_shards, write_token_shards
from shelflens.llm.toxicity import (
    DEFAULT_THRESHOLD,
    flag_toxic,
    split_labels,
    train_classifier,
)
from shelflens.llm.warc import read_warc, write_warc
from shelflens.sources.tables import repartition_if_small
from shelflens.workspace import make_scratch_path

BPE_RANKS = "byte_bpe_50k.tiktoken"
BPE_TOKENIZER = "byte_bpe_50k.json"
SUBWORD_PIECES = "piece_bpe_32k.model"
# Sampling weights at the start, middle and end of training, assigned to sources round-robin. They average 5, 2 and 1:
# high weights decay over training while low weights ramp up.
CURRICULUM = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.25, 1.0, 1.75))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the training and calibration labels for the toxicity classifier, excluding a 20% holdout."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return split_labels(read_corpus_table(spark, data_dir), labels)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, and mark the first of each group as kept."""
    return mark_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles are within Hamming distance 2."""
    return simhash_groups(
        repartition_if_small(read_corpus_table(spark, data_dir)),
        shingle_words=3,
        max_distance=2,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and return a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's metadata. Revisits use their header's size and digest."""
    path = make_scratch_path(spark, "warc")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), path, captured_at=datetime.now(UTC)
    )
    return read_warc(spark, path).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a source mix of 1.5 times the corpus size, and return how much of each document is sampled and when."""
    return plan_mix(
        read_corpus_table(spark, data_dir), CURRICULUM, budget=1.5, max_epochs=2
    ).usage()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    return encode_and_decode(
        repartition_if_small(read_corpus_table(spark, data_dir))
    ).drop("ids")


def encode_and_decode(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each row's token ``ids``, token count, digests of the ids and decoded bytes, and the ``keep`` columns."""
    return bpe.round_trip_documents(
        docs, bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS)), keep
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
        *keep,
    )


def lattice_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a subword language model fitted on six of seven folds."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(SUBWORD_PIECES))
    return score_documents(
        repartition_if_small(read_corpus_table(spark, data_dir)),
        vocabulary,
        held_out=assign_fold(7) == 2,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and classify it at both the default 0.5 and its language's threshold."""
    docs, (train_labels, calibration_labels) = read_corpus_table(
        spark, data_dir
    ), training_labels(spark, data_dir)
    return flag_toxic(
        repartition_if_small(docs),
        train_classifier(docs, train_labels),
        calibration_labels,
    ).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token shards, and read back each document's offset, length and checksum."""
    path = make_scratch_path(spark, "tokens")
    write_token_shards(
        read_corpus_table(spark, data_dir),
        path,
        resolve_tokenizer_path(BPE_TOKENIZER),
        end_id=0,
    )
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark the longest of each group as kept."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the outlier thresholds for its language and source."""
    return evaluate_quality(repartition_if_small(read_corpus_table(spark, data_dir)))


def _label_is_held_out() -> Column:
    return assign_fold(5).eqNullSafe(0)

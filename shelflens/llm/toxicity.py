"""Detect toxic documents with a convolutional classifier and per-language calibrated thresholds.

The model is trained on a bounded sample of labelled documents. It then scores every document from its text alone,
and held-out labels are used to calibrate each language's threshold.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import Batches, cache_per_worker, slice_batches
from shelflens.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    wrap_rows_in_struct,
    doc_id,
    document_key,
    valid_text,
)
from shelflens.llm.key_filter import bloom_anti_join
from shelflens.llm.text_cnn import TextCnn, concatenate, hash_texts, train
from shelflens.operators.joins import salted_lookup
from shelflens.operators.ranking import first_row_per_group
from shelflens.workspace import materialize

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 1 << 25
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
MIN_EXAMPLES_PER_CLASS = 20
CALIBRATION_ONE_IN = 8


def split_labels(
    docs: DataFrame, labels: DataFrame, holdout_one_in: int = CALIBRATION_ONE_IN
) -> tuple[DataFrame, DataFrame]:
    """Split labels into training and calibration sets, holding out one in every ``holdout_one_in`` ids by hash.

    The model is overconfident on its training data, so those scores don't reveal its errors. No labels are held out
    for a language whose holdout set would be too small for `calibrate_thresholds` to use.
    """
    valid_labels = _clean_labels(labels)
    candidates = valid_labels.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(holdout_one_in)) == 0
    )
    candidates = candidates.join(docs.select(doc_id(), _language_key()), "doc_id")
    min_class_count = F.least(
        *(F.count_if(F.col("toxic") == label) for label in (0, 1))
    ).alias("examples")
    eligible_languages = (
        candidates.groupBy("language")
        .agg(min_class_count)
        .where(F.col("examples") >= MIN_EXAMPLES_PER_CLASS)
    )
    holdout = (
        salted_lookup(candidates, eligible_languages, ["language"], "doc_id")
        .select(*valid_labels.columns)
        .distinct()
    )
    holdout = materialize(holdout, "calibration-labels")
    return valid_labels.join(holdout, "doc_id", "left_anti"), holdout


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 42,
) -> TextCnn:
    """Train the classifier on whole documents, using ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

    Documents are sampled by hash, up to ``sample_documents`` documents and ``sample_bytes`` of text, with each class
    limited to half of both budgets. A text that exceeds the remaining budget is skipped, and later texts are still
    considered. Raises ValueError if a class has labelled texts but none fits, since nothing could be learned.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. If there are no
    labelled documents, the classifier predicts non-toxic for every input.
    """
    candidates = _clean_labels(labels).join(
        docs.select(doc_id()), "doc_id", "left_semi"
    )
    candidates = candidates.withColumn("lot", F.xxhash64("doc_id", F.lit(seed)))
    negatives, positives = (
        candidates.where(f"toxic = {label}").orderBy("lot").limit(sample_documents // 2)
        for label in (0, 1)
    )
    sampled_docs = docs.select(doc_id(), valid_text()).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    examples = materialize(
        first_row_per_group(sampled_docs, ["doc_id"], ["text"]), "labelled-sample"
    )
    sample = _limit_to_byte_budget(examples, sample_bytes // 2).toArrow().sort_by("lot")
    texts = concatenate(
        [hash_texts(batch["text"]) for batch in slice_batches(sample.to_batches())]
    )
    return train(texts, sample["toxic"].to_numpy(), seed)


def flag_toxic(docs: DataFrame, classifier: TextCnn, labels: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``lang``, per-language ``threshold`` and ``rejected`` flag.

    Thresholds are calibrated on ``labels``, which should be held out from training; see `split_labels`. A row is
    rejected if its score is at or above the threshold. Null and empty texts are scored as texts with no words.
    A null ``lang`` is treated as a separate language. Null ids and duplicate rows are scored like any other row.
    Empty input returns no rows, and other columns are ignored.
    """
    return _with_toxicity_flags(docs, classifier, labels).select(
        "doc_id", "score", "lang", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, classifier: TextCnn, labels: DataFrame) -> DataFrame:
    """Filter out the rows that `flag_toxic` rejects, preserving all columns."""
    rejected_keys = (
        _with_toxicity_flags(docs, classifier, labels)
        .where("rejected")
        .select("document", "language")
        .distinct()
    )
    return bloom_anti_join(
        wrap_rows_in_struct(docs, document_key(), _language_key()),
        materialize(rejected_keys, "rejected"),
    ).select("row.*")


def calibrate_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``threshold`` with the fewest misclassifications per ``lang``, given each ``doc_id`` and ``score``.

    Thresholds are searched in steps of 0.01, and ties go to the one closest to 0.5. Languages with fewer than
    `MIN_EXAMPLES_PER_CLASS` labels in either class are omitted.
    """
    labelled_scores = scores.join(_clean_labels(labels), "doc_id")
    histogram = labelled_scores.groupBy(
        "lang", "toxic", F.floor(F.col("score") * THRESHOLD_STEPS).alias("reached")
    ).count()
    threshold_grid = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    is_toxic = F.col("toxic") == 1

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    metrics = threshold_grid.groupBy(
        "lang", (F.col("step") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        count_where((F.col("reached") >= F.col("step")) != is_toxic).alias("errors"),
        F.least(count_where(is_toxic), count_where(~is_toxic)).alias("examples"),
    )
    sort_key = F.struct(
        "errors", F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible_metrics = metrics.where(F.col("examples") >= MIN_EXAMPLES_PER_CLASS)
    return eligible_metrics.groupBy("lang").agg(
        F.min_by("threshold", sort_key).alias("threshold")
    )


def _with_toxicity_flags(
    docs: DataFrame, classifier: TextCnn, labels: DataFrame
) -> DataFrame:
    get_model = cache_per_worker(docs.sparkSession, TextCnn, *classifier)

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            scores = get_model().probabilities(hash_texts(batch["text"]))
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    texts = docs.select(
        document_key(), doc_id(), F.col("lang").cast("string"), valid_text()
    )
    scores = materialize(
        texts.mapInArrow(
            score_partition,
            f"{DOCUMENT_KEY_SCHEMA}, doc_id long, lang string, score double",
        ),
        "toxicity",
    )
    thresholds = materialize(
        calibrate_thresholds(scores, labels).select(_language_key(), "threshold"),
        "thresholds",
    )
    joined = scores.select("*", _language_key()).join(thresholds, "language", "left")
    return joined.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.col("score") >= F.col("threshold")
    )


def _limit_to_byte_budget(examples: DataFrame, bytes_per_class: int) -> DataFrame:
    """Greedily select the examples that fit each class's byte budget, in order of their sampling hash (``lot``)."""
    sizes = sorted(examples.select("lot", "toxic", F.octet_length("text")).collect())
    remaining_bytes = {label: bytes_per_class for _, label, _ in sizes}
    selected = {}
    for sample_hash, label, size in sizes:
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected[sample_hash] = label
    if missing_classes := remaining_bytes.keys() - selected.values():
        raise ValueError(
            f"Every text labelled {min(missing_classes)} is over {bytes_per_class} bytes. Raise sample_bytes."
        )
    selected_hashes = examples.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(list(selected), pa.int64())})
    )
    return examples.join(F.broadcast(selected_hashes), "lot", "left_semi")


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _language_key() -> Column:
    """Return the language as a null-safe join key."""
    return F.struct(F.col("lang").cast("string").alias("lang")).alias("language")

"""Naive Bayes text classifier: a token language model per label, trained from token counts and applied with a join."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.workspace import materialize

# Additive smoothing: a label-neutral pseudo-count added to every token, so that rare tokens carry little weight.
SMOOTHING_ALPHA = 20
# Weights are stored as fixed-point integers so that sums are exact and scores do not depend on partitioning.
WEIGHT_SCALE = 1_000_000
TOKEN_BUCKETS = 1 << 19


def _token_bucket() -> Column:
    return F.pmod(F.xxhash64("token"), F.lit(TOKEN_BUCKETS))


@dataclass(frozen=True)
class TextClassifier:
    """Trained model. ``weights`` maps each token ``bucket`` to ``evidence``, an array with one log-likelihood ratio
    for each of the ``labels`` seen in training.

    Tokens are hashed into `TOKEN_BUCKETS` buckets, so none are dropped and the table stays small enough to broadcast.
    """

    labels: Sequence[str]
    weights: DataFrame

    def predict(
        self, df: DataFrame, tokens: Column, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``key_columns``, which must uniquely identify a row, with the most likely ``label`` and its summed
        token weights as ``score``. The label is null if the model has no labels."""
        scores = F.array(
            *(
                F.sum(F.coalesce(F.get("evidence", i), F.lit(0)))
                for i in range(len(self.labels) or 1)
            )
        )
        best_position = F.array_position(scores, F.array_max(scores)).cast("int")
        labels = F.lit(list(self.labels)).cast("array<string>")
        return (
            df.select(*key_columns, F.explode_outer(tokens).alias("token"))
            .withColumn("bucket", F.when(F.isnotnull("token"), _token_bucket()))
            .join(F.broadcast(self.weights), "bucket", "left")
            .groupBy(*key_columns)
            .agg(
                F.try_element_at(labels, best_position).alias("label"),
                F.array_max(scores).alias("score"),
            )
        )


def train_classifier(
    examples: DataFrame, tokens: Column, label_column: str, labels: Sequence[str]
) -> TextClassifier:
    """Train a classifier on all tokens in ``examples``.

    Uses a uniform prior over labels, so predictions are not biased against rare labels.
    """
    counts = materialize(
        examples.select(label_column, F.explode(tokens).alias("token"))
        .groupBy(_token_bucket().alias("bucket"))
        .agg(
            *(F.count_if(F.col(label_column) == label).alias(label) for label in labels)
        ),
        "token-counts",
    )
    label_totals = {
        label: n
        for label, n in zip(labels, counts.agg(*map(F.sum, labels)).first())
        if n
    }
    bucket_total = reduce(add, map(F.col, labels))
    log_ratios = []
    for label, n in label_totals.items():
        share = n / sum(label_totals.values())
        lift = (F.col(label) + SMOOTHING_ALPHA * share) / (
            (bucket_total + SMOOTHING_ALPHA) * share
        )
        log_ratios.append((F.log(lift) * WEIGHT_SCALE).cast("int"))
    weights = counts.select(
        "bucket", F.array(*log_ratios).cast("array<int>").alias("evidence")
    )
    return TextClassifier(list(label_totals), materialize(weights, "token-weights"))

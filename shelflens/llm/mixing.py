"""Mix data sources into a single training order with time-varying proportions.

A source's schedule lists its weight at evenly spaced points from the start to the end of training, with linear
interpolation between them. The schedule's integral sets the source's share of the words. The integral up to a given
point is its cumulative demand, so the inverse gives the position at which the source's n-th word is needed. Each
source's documents are shuffled and concatenated, epoch by epoch. Each document is assigned the position of its middle
word, and all documents are sorted by position.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.functions.text import ColumnOrName
from shelflens.llm.corpus import WORD_PATTERN, wrap_rows_in_struct, document_key, text
from shelflens.operators.ranking import (
    ROWS_PER_TASK,
    first_row_per_group,
    add_row_numbers,
)
from shelflens.session import get_shuffle_parallelism
from shelflens.workspace import materialize

Schedule = Sequence[float]
Schedules = Mapping[str | None, Schedule] | Sequence[Schedule]

RANGES_PER_TASK = 8
TRAINING_ORDER = ("position", "origin", "document")


class MixPlan(NamedTuple):
    """A data mix plan, stored as three materialized tables that exclude the document text."""

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Report how the mix uses each input row.

        Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``positions``. Sizes are
        word counts. Positions range from 0 to 1 and give the points in training at which the document is sampled.
        """
        doc_positions = self.draws.groupBy("serial").agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        positions = F.coalesce("positions", F.array())
        return (
            self.documents.join(self.sources, "origin")
            .join(doc_positions, "serial", "left")
            .select(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.size(positions)).alias("taken"),
                "origin.source",
                positions.alias("positions"),
            )
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in training order, with all columns, once for each time they are sampled."""
        join_keys = ["origin", "document"]
        deduplicated = first_row_per_group(
            wrap_rows_in_struct(docs, _source_key(), document_key()),
            join_keys,
            join_keys,
        )
        return (
            self.draws.join(deduplicated, join_keys)
            .orderBy(*TRAINING_ORDER)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    schedules: Schedules,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> MixPlan:
    """Plan a training run of ``budget`` times the word count of ``docs``, which must also have a ``source`` column.

    ``schedules`` maps each source to its schedule; unlisted sources are excluded. A list of schedules is instead
    assigned round-robin to the sources in code point order. Each target is capped at ``max_epochs`` times the source's
    size, and the excess is redistributed to the other sources by weight. Documents are never split, so each source
    ends within half a document of its target. The plan depends on the rows and the ``seed``, not on partitioning.

    Null is treated as a separate source and sorts last. Null, empty and blank texts have size 0 and are never sampled.
    Duplicate rows and null ids get no special handling. Empty input returns an empty plan; other columns are ignored.
    """
    word_count = F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long")
    row_id = F.monotonically_increasing_id()
    doc_sizes = docs.select(
        _source_key(), document_key(), word_count.alias("size"), row_id.alias("serial")
    )
    documents = materialize(doc_sizes, "document-sizes")
    source_totals = documents.groupBy("origin").agg(
        F.count("*").alias("rows"), F.sum("size").alias("source_size")
    )
    source_weights = materialize(
        _with_schedules(materialize(source_totals, "source-sizes"), schedules),
        "source-weights",
    )
    sources = source_weights.withColumn(
        "target", _target_word_count(source_weights, budget, max_epochs)
    )

    queue = _build_sampling_queue(documents, sources, seed).withColumn(
        "demand", F.col("words_before") + F.col("size") / 2
    )
    sampled = queue.join(sources, "origin").where("demand < target")
    draws = sampled.select(
        "serial", "origin", "document", "size", _schedule_position().alias("position")
    )
    return MixPlan(
        documents,
        sources,
        materialize(draws.orderBy(*TRAINING_ORDER), "training-order"),
    )


def with_sequence(docs: DataFrame) -> DataFrame:
    """Add a zero-based ``sequence`` column that numbers the rows of a stored mix in write order.

    Spark reads files by size rather than by name, so the training order is lost on read unless it is a column.
    The numbers are derived from each row's file path and row index, which avoids re-sorting the text. Input that isn't
    backed by Parquet files is materialized as is first. Nulls and duplicate rows are numbered like any other row,
    empty input stays empty, and an existing ``sequence`` column is overwritten.
    """
    try:
        indexed = _with_file_positions(docs)
    except AnalysisException:
        indexed = _with_file_positions(materialize(docs, "mix"))
    file_sizes = (
        indexed.groupBy("file")
        .agg((F.max("place") + 1).alias("size"))
        .withColumn("mix", F.col("size") * 0)
    )
    # Sort by name length first, because part numbers can exceed their zero padding.
    offsets = file_sizes.select(
        "file",
        _exclusive_running_sum(["mix"], [F.length("file"), "file"]).alias("offset"),
    )
    with_offsets = indexed.join(materialize(offsets, "file-offsets"), "file", "left")
    return with_offsets.select(
        F.col("row").withField("sequence", F.expr("offset + place")).alias("row")
    ).select("row.*")


def _with_file_positions(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    return wrap_rows_in_struct(
        docs, metadata["file_path"].alias("file"), metadata["row_index"].alias("place")
    )


def _source_key() -> Column:
    source = F.col("source").cast("string")
    return (
        F.struct(source.isNull(), source)
        .cast("struct<unnamed: boolean, source: string>")
        .alias("origin")
    )


def _integrate_schedule(schedule: Schedule) -> Column:
    """Return a struct of the schedule's ``rates``, cumulative trapezoidal ``areas``, and total area as ``weight``."""
    rates = np.array(schedule, float)
    if len(rates) < 2 or not np.all(np.isfinite(rates) & (rates >= 0)):
        raise ValueError(
            "A schedule needs weights for at least the start and the end, finite and not negative."
        )
    areas = np.append(0, np.cumsum(rates[1:] + rates[:-1])) / (2 * (len(rates) - 1))
    fields = {
        "rates": rates.tolist(),
        "areas": areas.tolist(),
        "weight": float(areas[-1]),
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _with_schedules(source_totals: DataFrame, schedules: Schedules) -> DataFrame:
    if isinstance(schedules, Mapping):
        cases = [
            F.when(
                F.col("origin.source").eqNullSafe(name), _integrate_schedule(schedule)
            )
            for name, schedule in schedules.items()
        ]
        assigned = source_totals.withColumn(
            "schedule", F.coalesce(*cases, _integrate_schedule([0, 0]))
        )
    else:
        numbered = add_row_numbers(
            source_totals.withColumn("mix", F.lit(0)), ["mix"], ["origin"], "turn"
        )
        round_robin_schedule = F.array(*map(_integrate_schedule, schedules))[
            (F.col("turn") - 1) % len(schedules)
        ]
        assigned = numbered.withColumn("schedule", round_robin_schedule)
    return assigned.select(*source_totals.columns, "schedule.*")


def _target_word_count(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(
            F.when(~is_capped, weight.cast("decimal(38, 18)"))
        ).cast("double")
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return F.least(cap.cast("double"), words_per_weight * weight)
        words_per_weight = next_words_per_weight


def _build_sampling_queue(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with its word offset in the source's shuffled order as ``words_before``.

    Rows are ordered by a uniform hash, so equal hash ranges split even a very large source into small buckets. The
    running sum is computed within each bucket and then added to the bucket's offset.
    """
    num_buckets = RANGES_PER_TASK * get_shuffle_parallelism(documents.sparkSession)
    rows_per_bucket = min(ROWS_PER_TASK, 1 + documents.count() // num_buckets)
    epochs = F.sequence(F.lit(1), F.ceil(F.try_divide("target", "source_size")))
    sort_key = (
        F.col("epoch")
        + F.shiftrightunsigned(F.xxhash64("document", "epoch", F.lit(seed)), 24)
        / 2.0**40
    )
    entries = (
        documents.where("size > 0")
        .join(sources.where("target > 0"), "origin")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("lot", sort_key)
        .withColumn(
            "stretch", F.floor(F.col("lot") * F.ceil(F.col("rows") / rows_per_bucket))
        )
        .select(*documents.columns, "lot", "stretch")
    )
    bucket_sizes = entries.groupBy("origin", "stretch").agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.select(
        "origin",
        "stretch",
        _exclusive_running_sum(["origin"], ["stretch"]).alias("offset"),
    )
    offset_in_bucket = _exclusive_running_sum(
        ["origin", "stretch"], ["lot", "document", "serial"]
    )
    return entries.join(bucket_offsets, ["origin", "stretch"]).withColumn(
        "words_before", F.col("offset") + offset_in_bucket
    )


def _exclusive_running_sum(
    partition_by: list[str], order_by: list[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _schedule_position() -> Column:
    """Return the position at which the schedule's integral reaches the fraction ``demand / target`` of its total."""
    target_area = F.col("weight") * F.col("demand") / F.col("target")
    num_segments = F.size("rates") - 1
    segment = (
        F.least(
            F.size(F.filter("areas", lambda area: area < target_area)), num_segments
        )
        - 1
    )
    start_rate = F.col("rates")[segment]
    end_rate = F.col("rates")[segment + 1]
    remaining_area = (target_area - F.col("areas")[segment]) * num_segments
    rate_at_position = F.sqrt(
        F.greatest(
            start_rate * start_rate + 2 * (end_rate - start_rate) * remaining_area,
            F.lit(0.0),
        )
    )
    return (
        segment + 2 * remaining_area / (start_rate + rate_at_position)
    ) / num_segments

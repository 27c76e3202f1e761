"""Drop redelivered records and deduplicate listings of the same product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.functions.text import ColumnOrName
from shelflens.schemas import FEED_ORDER, SCRAPED_FIELDS


def drop_duplicate_records(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``record_id`` and ``columns``, dropping redelivered records.

    Rows that share a record id are exact duplicates, so a plain ``distinct`` on the required columns removes them,
    map-side where possible.
    """
    return records.select("record_id", *columns).distinct()


def select_record_by_completeness(
    record: ColumnOrName,
    order_by: Sequence[str] = FEED_ORDER,
    margin: int = 1,
    max_keys: int | None = len(SCRAPED_FIELDS),
) -> Column:
    """Return an aggregate expression that selects one record per group. In ``order_by`` order, a later record
    replaces the current selection only if its field count (``n_keys``) is greater by more than ``margin``.

    The rule is defined as a sequential scan, but two properties allow a small, mergeable aggregation state:

    * Only the first record with each field count can be selected, so the first position of each count determines the
      selected count.
    * The selected count is within ``margin`` of the maximum, so the result is the most complete record among those
      whose count is congruent to it modulo ``margin + 1``. Only that many full records need to be buffered.

    It therefore needs one shuffle, supports partial aggregation, ignores duplicate rows, and also works on a stream.

    Pass ``max_keys=None`` when field counts are unbounded but each group comes from a single document; the position
    and field count of every record in the group are then buffered.
    """
    field_count = F.col("n_keys").cast("int")
    completeness_order = F.struct((-field_count).alias("lack"), *order_by)
    if margin == 0:
        return F.min_by(record, completeness_order)
    entry = F.struct(*order_by, field_count.alias("n_keys"))
    if max_keys is None:
        entries = F.collect_list(entry)
    else:
        entries = F.array(
            *(F.min(F.when(field_count == n, entry)) for n in range(max_keys + 1))
        )
    modulus = margin + 1
    selected_count = F.aggregate(
        F.sort_array(entries),
        F.lit(-modulus),
        lambda acc, x: F.when(x.n_keys > acc + margin, x.n_keys).otherwise(acc),
    )
    candidates = F.array(
        *(
            F.min_by(record, F.when(field_count % modulus == n, completeness_order))
            for n in range(modulus)
        )
    )
    return F.get(candidates, selected_count % modulus)


def dedup_listings(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = FEED_ORDER,
    margin: int = 1,
    max_keys: int | None = len(SCRAPED_FIELDS),
) -> DataFrame:
    """Return one row per key, chosen by `select_record_by_completeness`, with the product's first ``list_pos``."""
    value_cols = [
        name for name in records.columns if name not in (*keys, "list_pos", "n_keys")
    ]
    return (
        # Build the struct before aggregating so each record is copied as one block of bytes, not field by field.
        records.withColumn("record", F.struct(*value_cols))
        .groupBy(*keys)
        .agg(
            F.min("list_pos").alias("list_pos"),
            select_record_by_completeness("record", order_by, margin, max_keys).alias(
                "held"
            ),
        )
        .select(*keys, "list_pos", "held.*")
    )

"""Salted joins for skewed keys when the lookup table is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflens.session import get_shuffle_parallelism

SALTS_PER_TASK = 8


def salted_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with unique ``keys``, salting the join key to spread its rows across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so single-row keys add no replication.
    """
    salt = F.pmod(
        F.xxhash64(row_id_col),
        F.lit(SALTS_PER_TASK * get_shuffle_parallelism(df.sparkSession)),
    )
    salted = df.withColumn("_salt", salt)
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")

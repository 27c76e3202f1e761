"""Column expressions and helpers shared by the corpus operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_TYPE = "struct<doc_id: long, text_hash: long>"
DOCUMENT_KEY_SCHEMA = f"document {KEY_TYPE}"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_text() -> Column:
    """Like `text`, but replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text()).alias("text")


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents even when their ids are null or duplicated.

    Its type exactly matches that of a key read back from storage. Otherwise a join would add a cast, and a window on
    the same key would shuffle the texts a second time.
    """
    return F.struct(doc_id(), F.xxhash64(text())).cast(KEY_TYPE).alias("document")


def wrap_rows_in_struct(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside ``columns`` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. Null if the id is null."""
    return F.crc32(doc_id().cast("string")) % num_folds


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a vocabulary file path against ``TOKENIZER_DIR``, unless ``name`` is already absolute."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)

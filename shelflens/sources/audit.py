"""Profile landed JSON files of any structure to detect collector failures and schema drift."""

import sys
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.text import truncate_text
from shelflens.session import register_pickle_by_value
from shelflens.sources.json_blocks import Entry, iter_entries
from shelflens.sources.json_files import as_text, scan_json

# Any first character not listed here starts a number.
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
FILE_ID_COLUMNS = ("file_id", "run_id", "file_name")
BLOCK_SUMMARY_SCHEMA = "shape string, is_empty boolean, first_place long, keys array<string>, list_length long"
FIELD_SAMPLE_SCHEMA = "field_pos long, field_name string, value_kind string, value string, sample_json string"


def profile_json_feeds(
    files: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each file's ``status`` (ok, empty or invalid) and, if ok, its shape, keys and first array's length.

    `FILE_ID_COLUMNS` and ``passthrough_cols`` are carried through to the output.
    """
    id_cols = (*FILE_ID_COLUMNS, *passthrough_cols)
    shape = F.when(~F.col("is_empty"), F.col("shape"))
    top_keys = F.when(shape == "object", F.col("keys"))
    file_summaries = (
        scan_json(
            files,
            id_cols,
            2,
            _summarize_block,
            StructType.fromDDL(BLOCK_SUMMARY_SCHEMA),
        )
        .groupBy(*id_cols, "shape", "is_empty")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("first_place", "keys")))["keys"]
            ).alias("keys"),
            F.max("list_length").alias("list_length"),
        )
    )
    return file_summaries.select(
        *id_cols,
        F.when(F.isnull("shape"), "invalid")
        .when(F.col("is_empty"), "empty")
        .otherwise("ok")
        .alias("status"),
        shape.alias("shape"),
        F.array_size(top_keys).cast("long").alias("key_count"),
        top_keys.alias("top_keys"),
        F.when(shape == "object", F.col("list_length")).alias("first_list_length"),
        F.when(shape == "array", F.col("list_length")).alias("item_count"),
    )


def sample_json_fields(files: DataFrame, max_length: int = 100) -> DataFrame:
    """Return the fields of each file's first record in document order, truncating text to ``max_length`` code points.

    The first record is the first element of a top-level array, or of the array under the first key.
    """
    id_cols = ("file_id", "file_name")
    fields = scan_json(
        files,
        id_cols,
        2,
        _extract_first_record_fields,
        StructType.fromDDL(FIELD_SAMPLE_SCHEMA),
    ).where(F.isnotnull("field_pos"))
    sample_value = truncate_text("value", max_length).alias("sample_value")
    return fields.select(
        *id_cols, "field_pos", "field_name", "value_kind", sample_value, "sample_json"
    )


def _summarize_block(entries: list[Entry]) -> Iterator[tuple]:
    """Yield a block's summary, including the top-level keys that start in it and the first array's length so far."""
    first_entry = entries[0]
    shape, list_level = {"{": ("object", 1), "[": ("array", 0)}.get(
        first_entry.shape[0], ("scalar", 0)
    )
    key_entries = [
        entry
        for entry in entries
        if shape == "object" and entry.places and not any(entry.places[1:])
    ]
    lengths = [
        entry.places[list_level] + 1
        for entry in entries
        if entry.shape[list_level:-1].startswith("[")
        and not any(entry.places[:list_level])
    ]
    keys = [as_text(entry.keys[0]) for entry in key_entries]
    is_empty = not first_entry.places and not first_entry.value
    yield shape, is_empty, key_entries[0].places[0] if key_entries else None, keys, max(
        lengths, default=None
    )


def _extract_first_record_fields(entries: list[Entry]) -> Iterator[tuple]:
    if entries[0].shape == "{[{" and not any(entries[0].places):
        fields = (field for field in iter_entries(entries[0].text, 1) if field.places)
    else:
        fields = (
            field
            for field in entries
            if field.shape[:-1] == "[{" and field.places[0] == 0
        )
    for shape, indices, keys, value, text in fields:
        json_type = JSON_TYPE_BY_FIRST_CHAR.get(shape[-1], "number")
        yield indices[-1], as_text(keys[-1]), json_type, as_text(value), (
            None if json_type == "string" else text
        )


register_pickle_by_value(sys.modules[__name__])

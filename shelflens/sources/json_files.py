"""Read nested JSON files of any size, using one task per file split.

Spark's built-in JSON readers need a whole document in one task, accept trailing garbage, and reject very long or deeply
nested values. Here Spark's text reader splits the files, and tasks concatenate the chunks into blocks. A block that
holds a whole file is parsed immediately. The others get their parser context from a two-pass structural scan:

1. Count each block's quotes and brackets. Prefix sums give its starting depth and whether it starts inside a string.
2. Find the commas between records in each block. Running totals give the keys open at its start, the number of
   preceding records, and the prefix of the record that spans its start.

Each record is then decoded once, by a strict parser, in the block where it ends. Memory use scales with the block size
and the largest record. A file is accepted only if all its blocks are valid, but since a block's context depends only on
preceding blocks, `salvage_json_records` can read a corrupt file up to its first error.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from shelflens.operators.joins import salted_lookup
from shelflens.session import register_pickle_by_value, limit_arrow_batch_size
from shelflens.sources.json_blocks import (
    Entry,
    compute_boundary_state,
    compute_block_stats,
    parse_until_error,
)
from shelflens.sources.landing import file_key, read_file_chunks
from shelflens.workspace import make_scratch_path, store

BLOCK_BYTES = 1 << 22
# As Python objects, rows use many times more memory than their text, especially short rows.
ROWS_HELD = 1000
# Every record contains this delimiter, so chunks are roughly record-sized and never split an escape or a character.
PIECE_END = "{"
BLOCK = "struct<start: long, number: int, size: long, length: long, quotes: long, rises: array<long>, text: binary>"
BLOCK_KEYS = ("file", "start", "number")
LOOSE_ENDS = (
    "file long, start long, number int, offset long, length long, end long, last_cut long, lowest int, "
    "commas array<long>, unfinished array<struct<level: int, text: binary>>"
)
CONTEXTS = "file long, start long, number int, offset long, before binary, resumed array<long>, stop long, is_last boolean"
# By default, Parquet buffers thousands of rows before checking their memory usage.
LARGE_ROWS = {
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

Batches = Iterable[pa.RecordBatch]
EntryMapper = Callable[[list[Entry]], Iterable[tuple]]


class ParsedBlock(NamedTuple):
    """The ``entries`` of the block at ``offset`` in a file of ``size`` bytes, up to any parse error at ``fault``."""

    entries: list[Entry]
    offset: int
    size: int
    fault: int | None
    is_whole_file: bool


def read_json_records(
    files: DataFrame,
    keep: Sequence[str],
    levels: int,
    record_schema: StructType,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per value at depth ``levels``, and per shallower scalar or empty container; see `scan_json`.

    Each row has a ``shape``, such as ``{[{`` for an object in an array under a key, and its path as ``places`` and
    ``keys``. Objects also have ``n_keys`` and a ``record``, whose fields are null unless their JSON values match the
    types in ``record_schema``. If a record has duplicate keys, the last value is used.
    """
    return scan_json(files, keep, levels, *_build_record_mapper(record_schema), folder)


def salvage_json_records(
    files: DataFrame, keep: Sequence[str], levels: int, record_schema: StructType
) -> DataFrame:
    """Materialize and return the `read_json_records` rows that precede the first error in each corrupt file.

    Each corrupt file also gets one row with a null ``shape``, where ``fault_offset`` is the byte offset at which
    parsing stopped and ``is_cut_off`` says whether the file is truncated there. Valid files produce no rows.
    """
    (map_entries, columns), folder = _build_record_mapper(
        record_schema
    ), make_scratch_path(files.sparkSession, "salvage")
    salvage_schema = StructType.fromDDL(
        "offset long, fault_offset long, is_cut_off boolean"
    ).add("entry", columns)

    def block_to_rows(parsed: ParsedBlock) -> Iterator[tuple]:
        yield parsed.offset, parsed.fault, parsed.fault == parsed.size > 0, None
        if parsed.fault is not None or not parsed.is_whole_file:
            yield from (
                (parsed.offset, None, None, entry)
                for entry in map_entries(parsed.entries)
            )

    def truncate_at_first_error(rows: DataFrame) -> DataFrame:
        errors = (
            rows.where("found.fault_offset IS NOT NULL")
            .groupBy("file")
            .agg(F.min("found.offset").alias("faulty"))
        )
        joined = salted_lookup(
            rows, store(errors, f"{folder}/faults"), ["file"], "found.offset", "left"
        )
        return joined.where(
            "found.offset <= faulty OR (faulty IS NULL AND found.entry IS NULL)"
        ).drop("faulty")

    rows = _scan_blocks(
        files,
        keep,
        levels,
        block_to_rows,
        salvage_schema,
        folder,
        truncate_at_first_error,
        skip_unbalanced=False,
    )
    is_unread = F.isnull("offset")
    defaults = {"fault_offset": 0, "is_cut_off": False}
    error_cols = (
        F.when(is_unread, value).otherwise(F.col(name)).alias(name)
        for name, value in defaults.items()
    )
    salvaged = rows.select(*keep, *error_cols, "entry.*").where(
        "shape IS NOT NULL OR fault_offset IS NOT NULL"
    )
    return store(salvaged, f"{folder}/salvaged", LARGE_ROWS)


def scan_json(
    files: DataFrame,
    keep: Sequence[str],
    levels: int,
    map_entries: EntryMapper,
    columns: StructType,
    folder: str | None = None,
) -> DataFrame:
    """Convert each block's entries to rows with ``map_entries``, passing through the file's ``keep`` columns.

    ``files`` is a `landing.LandingZone` manifest or a DataFrame with a ``file_text`` column. A file that isn't a single
    valid JSON value produces one row of nulls instead, as does a manifest file for which the mapper returns no rows. A
    valid value nested too deeply to decode (many thousands of levels) fails the job. Results are stored in ``folder``.
    """
    folder = folder or (
        None
        if "file_text" in files.columns
        else make_scratch_path(files.sparkSession, "json")
    )

    def block_to_rows(parsed: ParsedBlock) -> Iterable[tuple | None]:
        return map_entries(parsed.entries) if parsed.fault is None else [None]

    def drop_corrupt_files(rows: DataFrame) -> DataFrame:
        corrupt_files = store(
            rows.where("found IS NULL").select("file").distinct(), f"{folder}/broken"
        )
        return rows.join(corrupt_files, "file", "left_anti")

    return _scan_blocks(
        files,
        keep,
        levels,
        block_to_rows,
        columns,
        folder,
        drop_corrupt_files,
        skip_unbalanced=True,
    )


def as_text(value: object) -> bytes | None:
    """Encode a JSON string as UTF-8, replacing unpaired surrogates with ``?``. Return None for non-strings."""
    return value.encode(errors="replace") if type(value) is str else None


def _build_record_mapper(record_schema: StructType) -> tuple[EntryMapper, StructType]:
    to_record = _build_converter(record_schema)

    def map_entries(entries: list[Entry]) -> Iterator[tuple]:
        for shape, positions, keys, value, _ in entries:
            yield shape, positions, list(map(as_text, keys)), (
                len(value) if shape[-1] == "{" else None
            ), to_record(value)

    columns = StructType.fromDDL(
        "shape string, places array<long>, keys array<string>, n_keys int"
    )
    return map_entries, columns.add("record", record_schema)


def _scan_blocks(
    files: DataFrame,
    keep: Sequence[str],
    levels: int,
    block_to_rows: Callable[[ParsedBlock], Iterable[tuple | None]],
    columns: StructType,
    folder: str | None,
    filter_split_rows: Callable[[DataFrame], DataFrame],
    skip_unbalanced: bool,
) -> DataFrame:
    """Apply ``block_to_rows`` to each block. ``filter_split_rows`` filters the rows ``found`` in multi-block files."""
    spark = files.sparkSession
    file_cols = ["file", *keep]
    schema = (
        files.select(F.lit(0).cast("long").alias("file"), *keep)
        .schema.toNullable()
        .add("found", columns)
    )
    first_pass_schema = StructType([*schema]).add("block", DataType.fromDDL(BLOCK))

    def parse_or_profile(block: dict) -> Iterator[tuple]:
        metadata = [block[name] for name in file_cols]
        text = block["text"]
        if block["start"] == 0 and len(text) >= block["size"]:
            entries, error_offset = parse_until_error(text[: block["size"]], levels)
            yield from (
                (*metadata, row, None)
                for row in block_to_rows(
                    ParsedBlock(entries, 0, block["size"], error_offset, True)
                )
            )
        else:
            quotes, *depth_deltas = compute_block_stats(text)
            yield *metadata, None, (
                block["start"],
                block["number"],
                block["size"],
                len(text),
                quotes,
                depth_deltas,
                text,
            )

    def parse_with_context(block: dict) -> Iterator[tuple]:
        metadata = [block[name] for name in file_cols]
        text = block["before"] + block["text"][: block["stop"]]
        entries, error_offset = parse_until_error(
            text, levels, block["resumed"], block["is_last"]
        )
        file_error_offset = (
            None
            if error_offset is None
            else block["offset"] - len(block["before"]) + error_offset
        )
        return (
            (*metadata, row)
            for row in block_to_rows(
                ParsedBlock(
                    entries, block["offset"], block["size"], file_error_offset, False
                )
            )
        )

    if "file_text" in files.columns:
        text = F.col("file_text").cast("binary")
        chunk_cols = {
            "file": F.monotonically_increasing_id(),
            "start": F.lit(0),
            "size": F.length(text),
            "piece": text,
        }
        chunks = files.withColumns(chunk_cols).select(*keep, *chunk_cols)
        return _flat_map_blocks(
            chunks, parse_or_profile, first_pass_schema, _joined
        ).select(*keep, "found.*")

    num_split_blocks = 0
    for chunks in read_file_chunks(files, keep, PIECE_END):
        observation = Observation()
        scanned = _flat_map_blocks(
            chunks, parse_or_profile, first_pass_schema, _joined
        ).observe(observation, F.count("block").alias("n"))
        with limit_arrow_batch_size(spark):
            scanned.write.options(**LARGE_ROWS).parquet(
                f"{folder}/first-pass", mode="append"
            )
        num_split_blocks += observation.get.get("n", 0)
    first_pass = spark.read.schema(first_pass_schema).parquet(f"{folder}/first-pass")
    rows = first_pass.where("block.number IS NULL").drop("block")
    if num_split_blocks:
        blocks = first_pass.where("block.number IS NOT NULL").select(
            *file_cols, "block.*"
        )
        with limit_arrow_batch_size(spark):
            with_context = blocks.join(
                _compute_block_contexts(blocks, levels, folder, skip_unbalanced),
                list(BLOCK_KEYS),
            )
            split_rows = store(
                _flat_map_blocks(with_context, parse_with_context, schema),
                f"{folder}/split-files",
                LARGE_ROWS,
            )
        rows = rows.unionByName(filter_split_rows(split_rows))
    unread_files = files.select(file_key(), *keep).join(
        rows.select("file").distinct(), "file", "left_anti"
    )
    return rows.unionByName(unread_files, allowMissingColumns=True).select(
        *keep, "found.*"
    )


def _compute_block_contexts(
    blocks: DataFrame, levels: int, folder: str, skip_unbalanced: bool
) -> DataFrame:
    """Compute the parser context of each block in which an entry ends.

    A context holds the unclosed text ``before`` the block, the ``resumed`` member positions and the ``stop`` offset.

    With ``skip_unbalanced``, files with unbalanced quotes or brackets are skipped. After a syntax error, the rest of a
    file can look like one record, so unclosed text is parsed whenever it doubles in size, and the scan of the file
    stops if it is invalid.
    """
    file_window = Window.partitionBy("file")
    preceding = file_window.orderBy("start", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset, quotes, depth = (
        F.zeroifnull(F.sum(name).over(preceding))
        for name in ("length", "quotes", "rise")
    )
    total_bytes, total_quotes, final_depth = (
        F.sum(name).over(file_window) for name in ("length", "quotes", "rise")
    )
    # A file's last chunk always ends in `PIECE_END`, even if the file doesn't, and the reader strips a byte order mark.
    extra_bytes = total_bytes - F.col("size")
    is_balanced = (total_quotes % 2 == 0) & (final_depth == extra_bytes)
    is_consistent = extra_bytes.between(0, 1) & (
        is_balanced | F.lit(not skip_unbalanced)
    )
    end = F.when(offset + F.col("length") == total_bytes, F.col("size") - offset)
    states = (
        blocks.withColumn("rise", F.get("rises", (quotes % 2).cast("int")))
        .withColumns(
            {
                "offset": offset,
                "in_string": quotes % 2 == 1,
                "depth": depth,
                "end": end,
                "adds_up": is_consistent,
            }
        )
        .where("adds_up")
        .select(*BLOCK_KEYS, "offset", "length", "in_string", "depth", "end")
    )

    def to_boundary_row(block: dict) -> Iterator[tuple]:
        boundary_state = compute_boundary_state(
            block["text"], block["in_string"], block["depth"], levels
        )
        yield *itemgetter(*BLOCK_KEYS, "offset", "length", "end")(
            block
        ), *boundary_state

    def concat_text(parts: list[dict]) -> bytes:
        return b"".join(part["text"] for part in parts)

    def accumulate_state(batches: Batches) -> Iterator[dict]:
        for _, file_blocks in groupby(_iter_rows(batches), itemgetter("file")):
            pending, commas, validated_bytes = (
                [],
                np.zeros(levels + 1, np.int64),
                BLOCK_BYTES,
            )
            for block in file_blocks:
                prefix = pending
                pending = [
                    part for part in prefix if part["level"] < block["lowest"]
                ] + block["unfinished"]
                if (
                    block["end"] is None
                    and (pending_bytes := sum(len(part["text"]) for part in pending))
                    > 2 * validated_bytes
                ):
                    validated_bytes, (_, error_offset) = (
                        pending_bytes,
                        parse_until_error(concat_text(pending), levels),
                    )
                    block["end"] = (
                        None if error_offset == pending_bytes else block["length"]
                    )
                if block["end"] is not None or block["last_cut"] is not None:
                    yield {**block, "text": concat_text(prefix), "resumed": commas[1:]}
                if block["end"] is not None:
                    break
                commas = (
                    np.where(np.arange(levels + 1) <= block["lowest"], commas, 0)
                    + block["commas"]
                )

    def to_context_row(block: dict) -> Iterator[tuple]:
        is_last = block["end"] is not None
        yield *itemgetter(
            *BLOCK_KEYS, "offset", "text", "resumed", "end" if is_last else "last_cut"
        )(block), is_last

    with_state = blocks.select(*BLOCK_KEYS, "text").join(
        store(states, f"{folder}/states"), list(BLOCK_KEYS)
    )
    boundaries = _flat_map_blocks(
        with_state, to_boundary_row, StructType.fromDDL(LOOSE_ENDS)
    )
    sorted_boundaries = boundaries.repartition("file").sortWithinPartitions(*BLOCK_KEYS)
    contexts = _flat_map_blocks(
        sorted_boundaries,
        to_context_row,
        StructType.fromDDL(CONTEXTS),
        accumulate_state,
    )
    # Write uncompressed so that the size estimate Spark uses to choose a broadcast join matches the in-memory size.
    return store(contexts, f"{folder}/contexts", {**LARGE_ROWS, "compression": "none"})


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _joined(batches: Batches) -> Iterator[dict]:
    """Concatenate the chunks of each file split into numbered blocks of about `BLOCK_BYTES`."""

    def concat_chunks(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.Scalar]]:
        ends = np.cumsum(pc.binary_length(batch["piece"]).to_numpy(), dtype=np.int64)
        changes = np.diff(
            [
                batch["file"].to_numpy(),
                batch["start"].to_numpy(),
                ends * 4 // BLOCK_BYTES,
            ]
        ).any(axis=0)
        bounds = np.r_[0, np.flatnonzero(changes) + 1, len(batch)]
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, batch["piece"].cast(pa.binary())), b""
        )
        return zip(batch.drop_columns("piece").take(bounds[:-1]).to_pylist(), texts)

    for file_split, segments in groupby(
        (part for batch in batches for part in concat_chunks(batch)), itemgetter(0)
    ):
        text, block_number = b"", 0
        for _, segment in segments:
            if len(text) >= BLOCK_BYTES:
                yield {**file_split, "number": block_number, "text": text}
                text, block_number = b"", block_number + 1
            text += segment.as_py()
        yield {**file_split, "number": block_number, "text": text}


def _flat_map_blocks(
    source: DataFrame,
    block_to_rows: Callable[[dict], Iterable[tuple]],
    schema: StructType,
    iter_blocks: Callable[[Batches], Iterator[dict]] = _iter_rows,
) -> DataFrame:
    """Apply ``block_to_rows`` to each block, flushing after `ROWS_HELD` rows or `BLOCK_BYTES` of input text."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, input_bytes = [], 0
        for block in iter_blocks(filter(len, batches)):
            for row in block_to_rows(block):
                rows.append(row)
                if len(rows) == ROWS_HELD:
                    yield pa.record_batch(list(zip(*rows)), arrow_schema)
                    rows, input_bytes = [], 0
            if (
                input_bytes := input_bytes + len(block["text"])
            ) >= BLOCK_BYTES and rows:
                yield pa.record_batch(list(zip(*rows)), arrow_schema)
                rows, input_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    return source.mapInArrow(process_partition, schema)


def _build_converter(wanted: DataType) -> Callable[[object], object]:
    """Build a converter from decoded JSON to Arrow-compatible values of type ``wanted``. Mismatches become None."""
    if isinstance(wanted, StructType):
        converters = [
            (field.name, _build_converter(field.dataType)) for field in wanted
        ]

        def convert_struct(value: dict) -> tuple:
            return tuple(
                [
                    convert(value[name]) if name in value else None
                    for name, convert in converters
                ]
            )

        return lambda value: convert_struct(value) if type(value) is dict else None
    if isinstance(wanted, ArrayType):
        convert_element = _build_converter(wanted.elementType)
        return lambda value: (
            list(map(convert_element, value)) if type(value) is list else None
        )
    return {
        StringType(): as_text,
        BooleanType(): lambda value: value if type(value) is bool else None,
        DoubleType(): lambda value: (
            float(value) if type(value) in (int, float) else None
        ),
        LongType(): lambda value: (
            value if type(value) is int and -(2**63) <= value < 2**63 else None
        ),
    }[wanted]


register_pickle_by_value(sys.modules[__name__])

"""Read and write datasets as JSON: one nested document per run and dataset, and one JSON Lines bundle per run.

Both writers take *entries*, the serialised records with a common schema that `serialize_entries` produces. Both
atomically overwrite the runs they are given (see `shelflens.sources.publications`) and leave other runs unchanged.
"""

import json
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.functions.text import ColumnOrName, column
from shelflens.operators.ranking import ROWS_PER_TASK, distinct_split_by_group_size
from shelflens.session import (
    register_pickle_by_value,
    get_shuffle_parallelism,
    limit_arrow_batch_size,
)
from shelflens.sources import storage
from shelflens.sources.feed_lines import STRICT_READING
from shelflens.sources.files import Folder, resolve_folder
from shelflens.sources.json_files import read_json_records
from shelflens.sources.landing import LandingZone
from shelflens.sources.mixed_files import UnreadableFileError
from shelflens.sources.publications import DATASET_KEYS, Publications
from shelflens.sources.results import JSON_OPTIONS
from shelflens.workspace import materialize, make_scratch_path

BUNDLE_KEYS = (*DATASET_KEYS, "category", "product_id")
FRAGMENTS = (
    "run_id long, dataset string, task int, batch int, file string, start long, stop long, brackets string, "
    "first_key string, last_key string"
)
COUNTED_IN_BUNDLES = "dataset string, category string, product_id string, record struct<competitors: array<struct<>>>, run_id long"
BYTES_PER_COPY = 1 << 23
ROWS_PER_SLICE = 500


def serialize_entries(
    records: DataFrame,
    dataset: str | Column,
    fields: Sequence[ColumnOrName],
    product: str | None = None,
    order: Sequence[ColumnOrName] = (),
    keep_nulls: bool = True,
) -> DataFrame:
    """Serialise each record's ``fields`` to JSON, keyed by category and, if given, the ``product`` column.

    With ``order`` (integer columns), the document layout is ``{"<category>[_<product>]": [record, ...]}``. Without it,
    each product has a single record and the layout is ``{"<category>": {"<product>": record}}``.
    """
    return records.select(
        "run_id",
        F.lit(dataset).alias("dataset"),
        "category",
        (F.col(product) if product else F.lit(None).cast("string")).alias("product_id"),
        F.array(*map(column, order)).cast("array<long>").alias("position"),
        F.to_json(
            F.struct(*fields), {**JSON_OPTIONS, "ignoreNullFields": not keep_nulls}
        ).alias("record"),
    )


def write_documents(
    entries: DataFrame, folder: str, expected_datasets: DataFrame
) -> None:
    """Publish one UTF-8 document of any size, ``<run id>/<dataset>.json``, for each run and dataset.

    Any of ``expected_datasets`` without entries is written as ``{}``, so a rerun leaves no stale output. Keys are
    ordered by their first record. ``entries`` should be materialized: they are range-partitioned and sorted, and each
    task renders its partition as text fragments, holding no state between batches. The fragments are then streamed
    into each document, so task memory is independent of both the size and the number of runs.
    """
    spark = entries.sparkSession
    scratch_dir = resolve_folder(spark, make_scratch_path(spark, "fragments"))
    schema = to_arrow_schema(StructType.fromDDL(FRAGMENTS))

    def write_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(batches):
            location, fragments = {
                "task": TaskContext.get().partitionId(),
                "batch": batch_id,
                "file": uuid.uuid4().hex,
            }, []
            scratch_dir.write(
                location["file"], _fragment_texts(_split_batch(batch), fragments)
            )
            yield pa.RecordBatch.from_pylist(
                [fragment | location for fragment in fragments], schema
            )

    def concat_fragments(
        output_dir: Folder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for batch_slice in _split_batch(batch)
            for row in batch_slice.to_pylist()
        )
        for (run_id, dataset), group in groupby(rows, itemgetter(*DATASET_KEYS)):
            output_dir.write(
                f"{run_id}/{dataset}.json",
                _iter_document_chunks(scratch_dir, filter(itemgetter("file"), group)),
            )
        return iter(())

    fragments = (
        _sort_in_document_order(entries)
        .mapInArrow(write_fragments, FRAGMENTS)
        .unionByName(
            expected_datasets.select(*DATASET_KEYS).distinct(), allowMissingColumns=True
        )
    )
    with limit_arrow_batch_size(spark):
        fragments = materialize(fragments, "fragment-index")
    partitioned_df = fragments.repartition(
        get_shuffle_parallelism(spark), *DATASET_KEYS
    )
    sorted_df = partitioned_df.sortWithinPartitions(*DATASET_KEYS, "task", "batch")
    with Publications(spark, folder).publishing(fragments) as staging_path:
        concat_df = sorted_df.mapInArrow(
            partial(concat_fragments, resolve_folder(spark, staging_path)), FRAGMENTS
        )
        concat_df.write.save(format="noop", mode="append")


def read_documents(
    spark: SparkSession, folder: str, dataset: str, record: StructType
) -> DataFrame:
    """Read a dataset's records as ``run_id``, ``feed_key``, ``array_index``, ``product_key`` and the ``record`` fields.

    Raises `UnreadableFileError` if a document is malformed.
    """
    files = (
        LandingZone(spark, folder)
        .files()
        .where(F.col("file_name") == f"{dataset}.json")
    )
    entries = read_json_records(files, ["run_id"], 2, record)
    if corrupt_row := entries.where(F.isnull("shape")).select("run_id").first():
        raise UnreadableFileError(
            f"{dataset}.json of run {corrupt_row.run_id} in {folder} isn't valid JSON."
        )
    return entries.where(F.size("places") == 2).selectExpr(
        "run_id",
        "keys[0] AS feed_key",
        "places[1] AS array_index",
        "keys[1] AS product_key",
        "record.*",
    )


def write_bundles(
    entries: DataFrame,
    folder: str,
    distinct: bool = False,
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Publish each run's entries to a ``run_id=<id>`` partition, one line per record with its dataset and key.

    With ``distinct``, entries are deduplicated, and a run of up to ``max_rows`` rows is still shuffled only once.
    Without it, ``entries`` should be materialized, since range partitioning samples them first.

    Returns ``key_count`` and ``record_count`` per run and dataset. The counts are read back from the new files before
    the commit, which also validates them. A line with a ``competitors`` array counts as one record per element.
    """
    spark = entries.sparkSession
    sort_cols = (*BUNDLE_KEYS, "position")
    small_runs, unpartitioned_df = (
        distinct_split_by_group_size(entries, sort_cols[:1], sort_cols[1:], max_rows)
        if distinct
        else (None, entries)
    )
    keys_json = F.to_json(F.struct(*BUNDLE_KEYS[1:]))
    line = F.concat(
        F.left(keys_json, F.length(keys_json) - 1),
        F.lit(',"record":'),
        "record",
        F.lit("}"),
    )

    def write_lines(df: DataFrame, path: str) -> None:
        df.sortWithinPartitions(*sort_cols).select("run_id", line).write.mode(
            "append"
        ).partitionBy("run_id").text(path)

    with Publications(spark, folder).publishing(
        entries.withColumn("dataset", F.lit("bundle"))
    ) as staging_path:
        if small_runs is not None:
            write_lines(small_runs, staging_path)
        if unpartitioned_df is not None:
            # Set the partition count explicitly: AQE coalesces by size, ignoring how many files each task opens.
            write_lines(
                unpartitioned_df.repartitionByRange(
                    get_shuffle_parallelism(spark), *sort_cols
                ),
                staging_path,
            )
        with storage.batched_listing(spark):
            lines = (
                spark.read.schema(COUNTED_IN_BUNDLES)
                .options(**STRICT_READING)
                .json(staging_path)
            )
        counts = (
            lines.groupBy(*BUNDLE_KEYS)
            .agg(
                F.sum(F.coalesce(F.array_size("record.competitors"), F.lit(1))).alias(
                    "records"
                )
            )
            .groupBy(*DATASET_KEYS)
            .agg(
                F.count("*").alias("key_count"), F.sum("records").alias("record_count")
            )
        )
        return materialize(counts, "bundle-counts")


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``run_id`` and JSON ``line`` of every record in the current bundles."""
    return Publications(spark, folder).lines("run_id")


def cross_join_datasets(runs: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Return one row per run and ``dataset``."""
    return runs.withColumn("dataset", F.explode(F.lit(list(datasets))))


def _sort_in_document_order(entries: DataFrame) -> DataFrame:
    is_array = F.size("position") > 0
    key_cols = [*DATASET_KEYS, "key"]
    keyed_df = entries.withColumn(
        "key", F.concat_ws("_", "category", F.when(is_array, F.col("product_id")))
    )
    key_order = materialize(
        keyed_df.groupBy(*key_cols).agg(F.min("position").alias("first_position")),
        "key-order",
    )
    sort_cols = (*DATASET_KEYS, "first_position", "key", "position", "product_id")
    object_member = F.concat(
        F.to_json(F.col("product_id").cast("variant")), F.lit(":"), "record"
    )
    item = F.when(is_array, F.col("record")).otherwise(object_member)
    brackets = F.when(is_array, "[]").otherwise("{}")
    return (
        keyed_df.join(key_order, key_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *key_cols, brackets.alias("brackets"), item.cast("binary").alias("item")
        )
    )


def _get_record_separator(last_key: str | None, key: str, brackets: str) -> bytes:
    """Return the bytes to write before a record under ``key``. ``last_key`` is the previous record's key, if any."""
    key_prefix = f"{json.dumps(key, ensure_ascii=False)}:{brackets[0]}"
    return (
        ","
        if key == last_key
        else key_prefix if last_key is None else f"{brackets[1]},{key_prefix}"
    ).encode()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices small enough to convert to Python objects."""
    return (
        batch.slice(start, ROWS_PER_SLICE)
        for start in range(0, len(batch), ROWS_PER_SLICE)
    )


def _fragment_texts(
    batches: Iterable[pa.RecordBatch], fragments: list[dict]
) -> Iterator[bytes]:
    """Yield the JSON text of the records in ``batches``, appending each document's byte range to ``fragments``."""
    bytes_written, current_document = 0, None
    for batch in batches:
        buffer = bytearray()
        for run_id, dataset, key, brackets, item in zip(*batch.to_pydict().values()):
            if current_document == (run_id, dataset):
                buffer += _get_record_separator(
                    fragments[-1]["last_key"], key, brackets
                )
            else:
                current_document = run_id, dataset
                metadata = {
                    "start": bytes_written + len(buffer),
                    "brackets": brackets,
                    "first_key": key,
                }
                fragments.append({"run_id": run_id, "dataset": dataset, **metadata})
            buffer += item
            fragments[-1].update(stop=bytes_written + len(buffer), last_key=key)
        bytes_written += len(buffer)
        yield bytes(buffer)


def _iter_document_chunks(
    scratch_dir: Folder, fragments: Iterable[dict]
) -> Iterator[bytes]:
    last_key, closing_brackets = None, "}"
    yield b"{"
    for fragment in fragments:
        yield _get_record_separator(
            last_key, fragment["first_key"], fragment["brackets"]
        )
        with scratch_dir.open(fragment["file"]) as file:
            for offset in range(fragment["start"], fragment["stop"], BYTES_PER_COPY):
                yield file.read_at(
                    min(BYTES_PER_COPY, fragment["stop"] - offset), offset
                )
        last_key = fragment["last_key"]
        closing_brackets = fragment["brackets"][1] + "}"
    yield closing_brackets.encode()


register_pickle_by_value(sys.modules[__name__])

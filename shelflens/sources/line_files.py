"""Write, list and read text files across many small partition folders, directly on the executors.

The layout matches Spark's ``partitionBy``. Spark itself commits such folders sequentially on the driver, keeps every
file name in driver memory to read them, and launches one task per 32 files.
"""

import math
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.session import register_pickle_by_value, get_shuffle_parallelism
from shelflens.sources.files import Folder
from shelflens.workspace import materialize

# Spark's rules for encoding partition values in folder names.
ESCAPED_IN_FOLDERS = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
BYTES_PER_READ = 1 << 22
BYTES_PER_TASK = 1 << 27

Batches = Iterable[pa.RecordBatch]


def write_line_files(
    lines: DataFrame, folder: Folder, partition_cols: Sequence[str]
) -> None:
    """Write each ``line`` to its partition folder. Rows must be sorted by ``partition_cols`` within each task.

    A retried task overwrites its own files.
    """

    def concat_lines(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.Scalar]]:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_numpy()
            for name in partition_cols
        )
        bounds = np.unique(np.concatenate([[0], *run_ends]))
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, batch["line"].cast(pa.binary())),
            b"\n",
        )
        return zip(batch.select(partition_cols).take(bounds[:-1]).to_pylist(), texts)

    def write_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in filter(len, batches) for chunk in concat_lines(batch)
        )
        for file_index, (values, partition_chunks) in enumerate(
            groupby(chunks, itemgetter(0))
        ):
            name = f"{_format_partition_path(values)}/part-{TaskContext.get().partitionId():05}-{file_index}.txt"
            folder.write(name, (text.as_py() + b"\n" for _, text in partition_chunks))
        return iter(())

    lines.select(*partition_cols, "line").mapInArrow(
        write_batches, "file string"
    ).write.save(format="noop", mode="append")


def list_line_files(partitions: DataFrame, folder: Folder) -> DataFrame:
    """Return a materialized listing of each ``file`` and its ``size`` in the folders of the given ``partitions``."""
    schema = StructType([*partitions.schema]).add("file", "string").add("size", "long")
    arrow_schema = to_arrow_schema(schema)

    def list_partition(values: dict) -> Iterator[dict]:
        path = _format_partition_path(values)
        return (
            {**values, "file": f"{path}/{name}", "size": size}
            for name, size in folder.sizes(path).items()
        )

    def list_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [file for row in batch.to_pylist() for file in list_partition(row)],
                arrow_schema,
            )

    repartitioned = partitions.repartition(
        get_shuffle_parallelism(partitions.sparkSession)
    )
    return materialize(repartitioned.mapInArrow(list_files, schema), "line-files")


def read_line_files(
    files: DataFrame, folder: Folder, keep: Sequence[str], size: int
) -> DataFrame:
    """Read each ``line`` of the files from `list_line_files`, passing through their ``keep`` columns.

    ``size`` is the total size of the files in bytes.
    """
    metadata_schema = to_arrow_schema(files.select(*keep).schema)

    def explode_lines(file_rows: list[dict], chunks: list[bytes]) -> pa.RecordBatch:
        lines = pc.split_pattern(pa.array(chunks, pa.string()), "\n")
        metadata = pa.RecordBatch.from_pylist(file_rows, metadata_schema).take(
            pc.list_parent_indices(lines)
        )
        return metadata.append_column("line", lines.flatten())

    def read_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        file_rows, chunks, buffered_bytes = [], [], 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            for chunk in _iter_line_chunks(folder, file["file"]):
                file_rows.append(file)
                chunks.append(chunk)
                if (buffered_bytes := buffered_bytes + len(chunk)) >= BYTES_PER_READ:
                    yield explode_lines(file_rows, chunks)
                    file_rows, chunks, buffered_bytes = [], [], 0
        if chunks:
            yield explode_lines(file_rows, chunks)

    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(size / BYTES_PER_TASK),
    )
    schema = StructType([*files.select(*keep).schema]).add("line", "string")
    return (
        files.select(*keep, "file")
        .repartition(num_tasks)
        .mapInArrow(read_files, schema)
    )


def _format_partition_path(values: dict) -> str:
    def escape_value(value: object) -> str:
        escaped = ESCAPED_IN_FOLDERS.sub(
            lambda match: f"%{ord(match[0]):02X}", str(value)
        )
        return NO_VALUE if value in (None, "") else escaped

    return "/".join(f"{name}={escape_value(value)}" for name, value in values.items())


def _iter_line_chunks(folder: Folder, name: str) -> Iterator[bytes]:
    """Yield a file in chunks of complete lines, omitting each chunk's trailing newline."""
    pending = []
    with folder.open(name) as file:
        size = file.size()
        for start in range(0, size, BYTES_PER_READ):
            lines, newline, remainder = file.read_at(
                min(BYTES_PER_READ, size - start), start
            ).rpartition(b"\n")
            if newline:
                yield b"".join([*pending, lines])
                pending = []
            pending.append(remainder)
    if any(pending):
        yield b"".join(pending)


register_pickle_by_value(sys.modules[__name__])

"""Extraction specs and the Spark job that applies them to a DataFrame of pages."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelflens.extraction import markup, matching
from shelflens.functions.text import ColumnOrName, column, extract_first_group
from shelflens.session import register_pickle_by_value, limit_arrow_batch_size
from shelflens.workspace import materialize

register_pickle_by_value(markup, matching)
log = logging.getLogger(__name__)

# Maps a page's HTML to its extracted values, nested by record and then by field.
PageReader = Callable[[str], list[list[list[str | None]]]]
# Limits worker memory: as Python objects, the extracted values are several times larger than their HTML.
HTML_BYTES_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class Field:
    """An output column, extracted from the elements within a record that match ``selector``.

    The value is the element's ``attribute``, or its text if unset. If the ``capture`` regex is given, only its first
    group is kept. ``take`` selects the first match, an array of all matches, or a boolean for whether any match exists.
    """

    name: str
    selector: str
    attribute: str | None = None
    take: Literal["first", "all", "exists"] = "first"
    capture: str | None = None

    def __post_init__(self) -> None:
        if self.take not in ("first", "all", "exists"):
            raise ValueError(f"Field {self.name!r} can't take {self.take!r}")

    def value(self, raw_values: Column) -> Column:
        """Convert the array of raw extracted values to this field's typed column."""

        def apply_capture(text: Column) -> Column:
            return extract_first_group(text, self.capture) if self.capture else text

        if self.take == "exists":
            return F.size(raw_values) > 0
        if self.take == "all":
            return F.array_compact(F.transform(raw_values, apply_capture))
        return apply_capture(F.get(raw_values, 0))


@dataclass(frozen=True)
class ExtractionSpec:
    """Defines one record per element matching ``base``, including nested ones. Selectors are validated on creation."""

    base: str
    fields: Sequence[Field] = ()

    def __post_init__(self) -> None:
        self.reader()

    def reader(self) -> PageReader:
        """Compile the spec into the function that Spark tasks apply to each page."""
        lookups = [
            matching.FieldLookup(
                matching.compile_selector(field.selector),
                field.attribute and field.attribute.lower(),
                field.take == "all",
            )
            for field in self.fields
        ]
        return partial(
            matching.find_records, matching.compile_selector(self.base), lookups
        )


def read_pages(
    pages: DataFrame,
    readers: Mapping[str, PageReader],
    page_type: ColumnOrName,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Parse each page's ``html`` with the reader for its ``page_type``, returning ``keep_columns`` and ``found``.

    ``found`` holds the extracted values. This is the only step that runs in Python workers. Each page is parsed once,
    in the task that scans it, and its HTML is not passed downstream. Results are yielded after every
    `HTML_BYTES_PER_SLICE` bytes of HTML. Pages that fail to parse are logged and produce no records.
    """
    keep_columns = list(keep_columns)
    input_df = pages.select(*keep_columns, column(page_type).alias("_kind"), "html")
    found_field = StructField("found", ArrayType(ArrayType(ArrayType(StringType()))))

    def parse_row(batch: pa.RecordBatch, row_index: int) -> list:
        reader = readers.get(batch["_kind"][row_index].as_py())
        html = batch["html"][row_index]
        try:
            return reader(html.as_py()) if reader and html.is_valid else []
        except Exception:
            log.exception(
                "Skipping unreadable page %s",
                batch.select(keep_columns).slice(row_index, 1).to_pylist(),
            )
            return []

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        start, slice_bytes = 0, 0
        for stop, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
            if (
                slice_bytes := slice_bytes + (size or 0)
            ) >= HTML_BYTES_PER_SLICE or stop == batch.num_rows:
                yield batch.slice(start, stop - start)
                start, slice_bytes = stop, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_type = pa.list_(pa.list_(pa.list_(pa.string())))
        for batch in chain.from_iterable(map(split_batch, batches)):
            found = pa.array(
                [parse_row(batch, row_index) for row_index in range(batch.num_rows)],
                found_type,
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep_columns)], found], [*keep_columns, "found"]
            )

    return input_df.mapInArrow(
        parse_batches,
        StructType([*(input_df.schema[name] for name in keep_columns), found_field]),
    )


def materialize_pages(parsed_pages: DataFrame) -> DataFrame:
    """Materialize a plan containing `read_pages`, limiting Arrow batches to a few MB while it runs."""
    with limit_arrow_batch_size(parsed_pages.sparkSession):
        return materialize(parsed_pages, "parsed-pages")


def explode_records(parsed_pages: DataFrame, spec: ExtractionSpec) -> DataFrame:
    """Explode the output of `read_pages` into one typed row per record, with ``list_pos`` in document order."""
    keep_columns = [name for name in parsed_pages.columns if name != "found"]
    return parsed_pages.select(
        *keep_columns, F.posexplode("found").alias("list_pos", "_values")
    ).select(
        *keep_columns,
        F.col("list_pos").cast("long"),
        *(
            field.value(F.col("_values")[i]).alias(field.name)
            for i, field in enumerate(spec.fields)
        ),
    )


def extract_records(
    pages: DataFrame, spec: ExtractionSpec, keep_columns: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Apply ``spec`` to the ``html`` column of any DataFrame, without a shuffle."""
    return explode_records(
        read_pages(pages, {"page": spec.reader()}, F.lit("page"), keep_columns), spec
    )

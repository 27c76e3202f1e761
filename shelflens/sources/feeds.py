"""Parse listing feeds: JSON files of the form ``{category: [record]}``, one per run and source."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.schemas import SCRAPED_FIELDS, SOURCES, build_schema
from shelflens.sources import storage
from shelflens.sources.json_files import read_json_records, salvage_json_records
from shelflens.sources.landing import LandingZone
from shelflens.workspace import scratch_folder, make_scratch_path

log = logging.getLogger(__name__)

FEED_FILE_NAMES = tuple(f"{source}.json" for source in SOURCES)
FEED_COLUMNS = ("file_id", "run_id", "data_source", "landing_date")
RECORD_COLUMNS = ("category", "category_pos", "list_pos", "n_keys", *SCRAPED_FIELDS)

NOT_AN_OBJECT_ERROR = "the file isn't a JSON object"
NOT_A_LIST_ERROR = "the category doesn't hold a list"


def is_feed() -> Column:
    """Return a predicate that matches landed files with a listing feed's file name."""
    return F.col("file_name").isin(*FEED_FILE_NAMES)


def feed_key(field: str) -> str:
    """Return the JSON key for a scraped field. A record's ``category`` key is the one shown on the product card."""
    return "category" if field == "card_category" else field


@dataclass(frozen=True)
class ParsedFeeds:
    """The result of parsing feed files. Each file has at least one row: a record, a parse error or a placeholder."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """One row per record, with its position in the file and ``n_keys``, its number of JSON keys."""
        return self.rows.where(F.isnotnull("n_keys")).select(
            *FEED_COLUMNS, *RECORD_COLUMNS
        )

    @property
    def problems(self) -> DataFrame:
        """The skipped files and categories, with the reason for each."""
        return self.rows.where(F.isnotnull("problem")).select(
            *FEED_COLUMNS, "category", "problem"
        )

    def report_problems(self, path: str) -> None:
        """Write all `problems` to ``path`` as JSON Lines and log their count."""
        observation = Observation()
        storage.overwrite_writer(
            self.problems.observe(observation, F.count("*").alias("problems"))
        ).json(path)
        if problem_count := observation.get.get("problems"):
            log.warning(
                "Skipped %d feed files or categories; they are listed in %s",
                problem_count,
                path,
            )


@dataclass(frozen=True)
class SalvagedFeeds:
    """The data recovered from malformed feed files, up to each file's first parse error."""

    entries: DataFrame

    @property
    def feeds(self) -> ParsedFeeds:
        """The complete records before the parse error, with the positions they would have had in a valid file."""
        return ParsedFeeds(_to_feed_rows(self.entries))

    @property
    def faults(self) -> DataFrame:
        """One row per file: ``fault``, ``fault_offset`` in bytes, and the salvaged record count and last position.

        ``fault`` is ``cut_off`` for a truncated file, ``not_json`` if the first byte is invalid, otherwise ``damaged``.
        """
        is_record = F.col("shape") == "{[{"
        offset = F.max("fault_offset")
        last_record = F.max(F.when(is_record, F.struct("places", "keys")))
        return self.entries.groupBy(*FEED_COLUMNS).agg(
            F.when(F.max("is_cut_off"), "cut_off")
            .when(offset == 0, "not_json")
            .otherwise("damaged")
            .alias("fault"),
            offset.alias("fault_offset"),
            F.count_if(is_record).alias("salvaged_count"),
            last_record["keys"][0].alias("last_category"),
            last_record["places"][1].alias("last_list_pos"),
        )


def _filter_feed_files(files: DataFrame) -> DataFrame:
    return files.where(is_feed()).withColumn(
        "data_source", F.substring_index("file_name", ".", 1)
    )


def _build_record_schema() -> StructType:
    return build_schema(*map(feed_key, SCRAPED_FIELDS))


def _flatten_feeds(files: DataFrame, scratch_path: str | None = None) -> DataFrame:
    return _to_feed_rows(
        read_json_records(
            _filter_feed_files(files),
            FEED_COLUMNS,
            2,
            _build_record_schema(),
            scratch_path,
        )
    )


def _to_feed_rows(entries: DataFrame) -> DataFrame:
    shape = F.coalesce("shape", F.lit(""))
    category_pos = F.get("places", 0)
    list_pos = F.get("places", 1)
    in_object = shape.startswith("{")
    in_list = shape.startswith("{[")
    problem = F.when(~in_object, NOT_AN_OBJECT_ERROR).when(
        ~in_list & category_pos.isNotNull(), NOT_A_LIST_ERROR
    )
    is_first_occurrence = (F.zeroifnull(list_pos) == 0) & (
        in_object | (F.zeroifnull(category_pos) == 0)
    )
    return entries.where(in_list | is_first_occurrence).select(
        *FEED_COLUMNS,
        problem.alias("problem"),
        F.get("keys", 0).alias("category"),
        category_pos.alias("category_pos"),
        list_pos.alias("list_pos"),
        F.when(shape == "{[{", F.col("n_keys")).alias("n_keys"),
        *(F.col("record")[feed_key(name)].alias(name) for name in SCRAPED_FIELDS),
    )


@contextmanager
def parsed_feeds(files: DataFrame, problems_path: str) -> Iterator[ParsedFeeds]:
    """Parse the listing feeds in ``files`` once, keeping the result in shared scratch storage until the context exits.

    Malformed files and categories that aren't lists are skipped without affecting the rest, and are reported at
    ``problems_path``. Records in a valid file are never dropped. A field is null if its JSON value has the wrong type.
    """
    with scratch_folder(files.sparkSession, "feeds") as scratch_path:
        feeds = ParsedFeeds(_flatten_feeds(files, scratch_path))
        feeds.report_problems(problems_path)
        yield feeds


def read_listing_feed(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Read the feed records at ``path``. With ``source``, treat every file as that source's feed, whatever its name."""
    if source not in (None, *SOURCES):
        raise ValueError(f"Unknown source {source!r}; expected one of {SOURCES}")
    files = LandingZone(spark, path).files()
    feeds = ParsedFeeds(
        _flatten_feeds(
            files.withColumn("file_name", F.lit(f"{source}.json")) if source else files
        )
    )
    feeds.report_problems(make_scratch_path(spark, "feed-problems"))
    return feeds.records


def salvage_feeds(files: DataFrame) -> SalvagedFeeds:
    """Read feeds of any size that `parsed_feeds` skips as invalid JSON, up to the first parse error.

    Everything after the error is discarded, since a missing quote or bracket changes the meaning of all that follows.
    """
    return SalvagedFeeds(
        salvage_json_records(
            _filter_feed_files(files), FEED_COLUMNS, 2, _build_record_schema()
        )
    )

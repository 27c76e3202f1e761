"""Recover listings from corrupt feed files into ``<output>/salvage``.

A collector that crashes mid-write leaves a truncated feed, which the cleaning job skips entirely. Its lists can't be
fetched again later, so the records before the parse error are worth recovering. They are stored separately from the
clean table because a file's last list may be incomplete; the ``combine`` command merges the two.
"""

from pyspark.sql import DataFrame

from shelflens.jobs.clean import build_feed_listings
from shelflens.sources.feeds import salvage_feeds
from shelflens.sources.listings import write_listings_parquet
from shelflens.sources.results import Result

FAULTS = Result(
    "salvage/faults",
    "file_id long, run_id long, data_source string, fault string, fault_offset long, salvaged_count long, "
    "last_category string, last_list_pos long",
)


def salvaged_table_path(output: str) -> str:
    """Return the path of the recovered listings table under a job's output folder."""
    return f"{output}/salvage/listings"


def salvage_feed_files(files: DataFrame, output: str) -> DataFrame:
    """Write the recoverable records of corrupt feeds in ``files`` as clean listings. Save and return the faults."""
    salvaged = salvage_feeds(files)
    write_listings_parquet(
        build_feed_listings(salvaged.feeds), salvaged_table_path(output)
    )
    FAULTS.save(salvaged.faults, output)
    return FAULTS.load(files.sparkSession, output)

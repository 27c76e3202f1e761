"""Read and write analysis results as JSON Lines for downstream stages and external tools."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.sources import storage
from shelflens.sources.listings import get_listings_path

log = logging.getLogger(__name__)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    return spark.range(0).drop("id").to(schema.toNullable()).limit(0)


@dataclass(frozen=True)
class Result:
    """A saved result, defined by its name within an output directory and its DDL schema."""

    name: str
    columns: str

    def path(self, output: str) -> str:
        return f"{output}/{self.name}.json"

    def save(self, df: DataFrame, output: str) -> None:
        """Overwrite the saved result with the declared columns of ``df``."""
        schema = StructType.fromDDL(self.columns)
        storage.overwrite_writer(df.select(*schema.names)).options(**JSON_OPTIONS).json(
            self.path(output)
        )

    def save_record(
        self, spark: SparkSession, record: Mapping[str, object], output: str
    ) -> None:
        """Overwrite the saved result with a single record, such as model parameters."""
        row = F.from_json(F.lit(json.dumps(record)), self.columns)
        self.save(
            spark.range(1, numPartitions=1).select(F.inline(F.array(row))), output
        )

    def load(self, spark: SparkSession, output: str) -> DataFrame:
        """Load the saved result. Return an empty DataFrame if it is missing, partially written, malformed or stale
        (older than the clean table in the output directory)."""
        saved_at = storage.get_completion_time(spark, self.path(output))
        if saved_at is None or saved_at < (
            storage.get_completion_time(spark, f"{get_listings_path(output)}.parquet")
            or 0
        ):
            log.warning("There is no complete, current result at %s", self.path(output))
            return no_rows(spark, StructType.fromDDL(self.columns))
        return (
            spark.read.schema(self.columns)
            .options(**JSON_OPTIONS, mode="DROPMALFORMED")
            .json(self.path(output))
        )

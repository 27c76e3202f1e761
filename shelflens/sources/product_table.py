"""Clean listings bucketed by product, so that per-product analyses avoid a shuffle.

``<table>_by_product`` is a bucketed Parquet table: all listings of a product are in the one file its id hashes to.
Spark gets the bucket spec from the session catalog, where `read_by_product` registers the folder as an external table,
so no metastore is needed.

Each bucket is read by one task, so hot products that would skew their bucket are stored separately, unbucketed. There
are few of them, so partial aggregation leaves very little data to shuffle.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.per_product import PRODUCT_KEY, SkewSplitListings
from shelflens.session import get_shuffle_parallelism
from shelflens.sources import storage
from shelflens.sources.results import Result
from shelflens.workspace import materialize

# Both are inside the bucketed table's folder but hidden from its scan. The layout is written last, as a commit marker.
HOT_PRODUCTS_PATH = "_apart/hot_products"
LAYOUT_METADATA = Result("_apart/layout", "buckets int, columns string")


def write_by_product(
    listings: DataFrame, table: str, buckets: int | None = None
) -> None:
    """Overwrite the table's copy bucketed by product. ``buckets`` defaults to the shuffle parallelism.

    A product is hot if it has more than half the rows of an average bucket, so at most ``2 * buckets`` products are hot.
    """
    spark = listings.sparkSession
    folder = _folder(table)
    buckets = buckets or get_shuffle_parallelism(spark)
    counts = listings.groupBy(F.col(PRODUCT_KEY).alias("hot_product")).count()
    hot_keys = F.broadcast(
        materialize(
            counts.where(2 * buckets * F.col("count") > listings.count()),
            "hot-products",
        )
    )
    is_hot = F.col(PRODUCT_KEY).eqNullSafe(F.col("hot_product"))
    writer = storage.overwrite_writer(
        listings.join(hot_keys, is_hot, "left_anti").repartition(buckets, PRODUCT_KEY)
    )
    writer.bucketBy(buckets, PRODUCT_KEY).sortBy(PRODUCT_KEY).saveAsTable(
        _get_catalog_table_name(spark, folder),
        "parquet",
        path=storage.get_qualified_path(spark, folder),
    )
    storage.overwrite_writer(listings.join(hot_keys, is_hot, "left_semi")).parquet(
        f"{folder}/{HOT_PRODUCTS_PATH}"
    )
    LAYOUT_METADATA.save_record(
        spark,
        {"buckets": buckets, "columns": listings.schema.toNullable().toDDL()},
        folder,
    )


def read_by_product(spark: SparkSession, table: str) -> SkewSplitListings:
    """Read the bucketed and hot-product listings written by `write_by_product` in this or an earlier session."""
    folder = _folder(table)
    layout = LAYOUT_METADATA.load(spark, folder).first()
    table_name = _get_catalog_table_name(spark, folder)
    if layout is None:
        raise FileNotFoundError(
            f"No complete listings by product at {folder}. Arrange the table first."
        )
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(
        f"CREATE TABLE {table_name} ({layout.columns}) USING parquet OPTIONS (path :path) "
        f"CLUSTERED BY ({PRODUCT_KEY}) SORTED BY ({PRODUCT_KEY}) INTO {layout.buckets} BUCKETS",
        args={"path": storage.get_qualified_path(spark, folder)},
    )
    return SkewSplitListings(
        spark.table(table_name),
        spark.read.schema(layout.columns).parquet(f"{folder}/{HOT_PRODUCTS_PATH}"),
    )


def _folder(table: str) -> str:
    return f"{table}_by_product"


def _get_catalog_table_name(spark: SparkSession, folder: str) -> str:
    return f"listings_by_product_{hashlib.sha256(storage.get_qualified_uri(spark, folder).encode()).hexdigest()[:16]}"

"""Orders and order lines stored in buckets by order id.

Both tables are cut into the same number of buckets by the hash of the order id,
so reports that join them read bucket against bucket without a shuffle.  Such
tables must be read through the catalog, which knows their buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_orders_in_buckets(orders: DataFrame, lines: DataFrame, out_dir: str, buckets: int, prefix: str = "bucketed_") -> tuple[DataFrame, DataFrame]:
    """Write both tables below ``out_dir`` and register them in the catalog; the stored (orders, lines).

    Choose ``buckets`` so that one bucket of the lines holds 128 to 256 MB.  Rows
    are dealt to their buckets before writing, so each bucket is one sorted file.
    Existing tables or files of these names are an error and stay as they are.
    """
    spark = orders.sparkSession
    for df, name, key in ((orders, "shop_orders", "id"), (lines, "order_lines", "order_id")):
        (
            df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            .option("path", f"{out_dir.rstrip('/')}/{name}").saveAsTable(prefix + name, mode="errorifexists")
        )
    return read_bucketed_orders(spark, prefix)


def read_bucketed_orders(spark: SparkSession, prefix: str = "bucketed_") -> tuple[DataFrame, DataFrame]:
    """The (orders, lines) that ``store_orders_in_buckets`` registered under ``prefix``."""
    return spark.table(f"{prefix}shop_orders"), spark.table(f"{prefix}order_lines")

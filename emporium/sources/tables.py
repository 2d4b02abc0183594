"""Declared schemas of the shop's stored tables and input feeds, and readers.

Every table is read with its declared column types, never inferred, and cast
to them, so a source with wider or looser types (JDBC metadata, old
snapshots) still yields the same DataFrame schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # catalog
    "shop_products": "id BIGINT, name STRING, price DECIMAL(18,6)",
    "shop_categories": "id BIGINT, name STRING",
    "product_categories": "id BIGINT, product_id BIGINT, category_id BIGINT",
    # orders
    "shop_orders": (
        "id BIGINT, price DECIMAL(18,6), status STRING, timestamp TIMESTAMP, "
        "email STRING, customer_address STRING"
    ),
    "order_lines": "id BIGINT, quantity INT, product_id BIGINT, order_id BIGINT",
    "order_events": (
        "event_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, action STRING, "
        "order_id_json STRING, actor_address STRING, has_keys BOOLEAN, "
        "has_passphrase BOOLEAN, credentials_ok BOOLEAN"
    ),
    "escrow_errors": "error_id BIGINT, logged_at TIMESTAMP, action STRING, order_id BIGINT, error STRING",
    "order_requests": "request_id BIGINT, ts TIMESTAMP, email STRING, payload STRING",
    "marketplace_sales": "sale_id BIGINT, sold_at TIMESTAMP, email STRING, product_id BIGINT, quantity INT",
    # catalog uploads
    "catalog_uploads": (
        "upload_id BIGINT, uploaded_at TIMESTAMP, owner_email STRING, "
        "file_name STRING, content STRING"
    ),
    # accounts and logs
    "users": (
        "email STRING, credential_digest STRING, forename STRING, surname STRING, "
        "role_name STRING"
    ),
    "auth_requests": (
        "request_id BIGINT, ts TIMESTAMP, kind STRING, email STRING, forename STRING, "
        "surname STRING, password_len INT, credential_digest STRING"
    ),
    "access_log": (
        "request_id BIGINT, ts TIMESTAMP, route STRING, required_role STRING, "
        "email STRING, token_role STRING, token_expires_at TIMESTAMP"
    ),
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of ``name`` in declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``tables_dir`` with its declared schema.

    The schema is given to the reader, so no footer scan is needed to infer
    it and a file with other column types fails loudly instead of drifting.
    """
    return spark.read.schema(schema(name)).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or file glob) of Parquet files as a stream of ``name`` rows."""
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_path(tables_dir: str, name: str) -> str:
    """Glob that a file stream source accepts for a single stored table file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"

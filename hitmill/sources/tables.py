"""Schemas and readers for a site's source tables, stored at ``<data_dir>/<name>.parquet``."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitmill.functions.nulls import all_not_null

SCHEMAS = {
    "access_log": "line_id bigint, server_name string, shipped_at timestamp_ntz, line string",
    "requests": (
        "request_id bigint, server_name string, shipped_at timestamp_ntz, "
        "logged_at timestamp_ntz, ip string, http_method string, url string, status string, "
        "body_bytes bigint, response_time bigint"
    ),
    "log_files": "file_name string, file_bytes binary",
    "ip_labels": "review_id bigint, ip string, reviewed_at timestamp_ntz, is_robot boolean",
    "networks": "network_id bigint, cidr string, owner_name string",
    "routes": (
        "route_id bigint, url_prefix string, service_name string, target_time bigint, "
        "valid_from timestamp_ntz"
    ),
}


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a possibly partitioned or empty Parquet table, with columns in ``schema`` order."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(path).select(*struct_type.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its schema from ``SCHEMAS``."""
    return read_parquet(
        spark, posixpath.join(data_dir, f"{name}.parquet"), SCHEMAS[name]
    )


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines delivered by the log shipper."""
    return read_table(spark, data_dir, "access_log")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed but unvalidated request records from servers that use structured logging."""
    return read_table(spark, data_dir, "requests")


def deduplicate_requests(
    requests: DataFrame, required_cols: Sequence[str], optional_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate requests, selecting ``request_id`` and the given columns.

    Rows with a null in any of ``required_cols`` are dropped. Redelivered records are exact
    duplicates, so ``distinct`` is sufficient, and it deduplicates map-side before the shuffle.
    """
    valid_df = requests.filter(all_not_null(*required_cols))
    return valid_df.select("request_id", *required_cols, *optional_cols).distinct()

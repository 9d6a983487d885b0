"""Idempotent ingestion of shipped log lines into a typed table or a quarantine table."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmill.plans.lineage import new_temp_path
from hitmill.sinks.append import append_missing
from hitmill.sources.parsing import COMMON_LAYOUT, FIELDS, Layout, parse_logs
from hitmill.sources.tables import read_access_log, read_parquet

TABLE_SCHEMA = (
    "line_id bigint, server_name string, log_date date, time_of_day string, utc_offset string, "
    "ip string, url string, status string, response_time bigint"
)
QUARANTINE_SCHEMA = (
    "line_id bigint, server_name string, line string, reason string, shipped_on date"
)

# Each day's lines are clustered into ranges of 2**bits ids, enabling data skipping on later reads.
_IDS_PER_FILE_BITS = 22


def quarantine_reason() -> Column:
    """Return the first validation failure of a parsed line, or null if the line is valid."""
    return (
        F.when(F.col("line").isNull() | F.col("line").rlike(r"^[ \t]*\z"), "blank")
        .when(F.col("time_of_day").isNull(), "no_time")
        .when(F.col("log_date").isNull(), "no_date")
        .when(F.coalesce("ip", "url", "status").isNull(), "no_request")
    )


def ingest_requests(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    layout: Layout = COMMON_LAYOUT,
) -> None:
    """Write valid lines to the table, partitioned by ``log_date``, and quarantine the rest.

    The quarantine is partitioned by ``reason`` and ``shipped_on``. Lines whose ``line_id`` is
    already stored are skipped, so loads may overlap or be rerun.
    """
    validated = parse_logs(lines, FIELDS, layout).withColumn(
        "reason", quarantine_reason()
    )
    write_valid_and_quarantined(
        validated, table_path, TABLE_SCHEMA, "log_date", quarantine_path
    )


def write_valid_and_quarantined(
    validated: DataFrame,
    table_path: str,
    table_schema: str,
    partition_by: str,
    quarantine_path: str,
) -> None:
    """Append new lines to the table if ``reason`` is null, and to the quarantine otherwise."""
    table_columns = StructType.fromDDL(table_schema).names
    is_rejected = F.col("reason").isNotNull()
    # Keep the raw text only for rejected lines to reduce the shuffle size.
    raw_line = F.when(is_rejected, F.col("line")).alias("line")
    columns = dict.fromkeys([*table_columns, "reason", "shipped_on"])
    day = (
        F.when(is_rejected, F.col("shipped_on"))
        .otherwise(F.col(partition_by))
        .alias("day")
    )
    id_range = F.shiftright("line_id", _IDS_PER_FILE_BITS).alias("id_range")
    # Duplicates match on every column, so one shuffle serves both deduplication and the write.
    deduplicated = (
        validated.withColumn("shipped_on", F.col("shipped_at").cast("date"))
        .select(*columns, raw_line, day, id_range)
        .repartition("day", "id_range")
        .distinct()
        .persist()
    )
    try:
        valid = deduplicated.filter(~is_rejected).select(*table_columns)
        append_missing(valid, table_path, "line_id", [partition_by])
        quarantined = deduplicated.filter(is_rejected).select(
            *StructType.fromDDL(QUARANTINE_SCHEMA).names
        )
        append_missing(
            quarantined, quarantine_path, "line_id", ["reason", "shipped_on"]
        )
    finally:
        deduplicated.unpersist()


def read_outcomes(
    spark: SparkSession, table_path: str, quarantine_path: str
) -> DataFrame:
    """Return each line's ``outcome``: ``loaded`` (with its fields) or its quarantine reason."""
    fields = ("log_date", "time_of_day", "ip", "url", "status", "response_time")
    loaded = read_parquet(spark, table_path, TABLE_SCHEMA)
    quarantined = read_parquet(spark, quarantine_path, QUARANTINE_SCHEMA)
    return loaded.select(
        "line_id", F.lit("loaded").alias("outcome"), *fields
    ).unionByName(
        quarantined.select("line_id", F.col("reason").alias("outcome")),
        allowMissingColumns=True,
    )


def query_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the access log into a new typed table and quarantine; return each line's outcome."""
    temp_dir = new_temp_path(spark, "ingest")
    paths = posixpath.join(temp_dir, "requests"), posixpath.join(temp_dir, "quarantine")
    ingest_requests(read_access_log(spark, data_dir), *paths)
    return read_outcomes(spark, *paths)

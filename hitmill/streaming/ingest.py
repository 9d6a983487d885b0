"""Streaming ingestion of raw log lines into typed tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.loads.ingest import write_valid_and_quarantined
from hitmill.sinks.commits import LoadId
from hitmill.sources.log_files import UNLIMITED_FILE_AGE, read_log_stream
from hitmill.sources.parsing import (
    COMMON_LAYOUT,
    FIELDS,
    REPORT_FIELDS,
    Layout,
    accepted_by,
    get_required_fields,
    parse_logs,
)
from hitmill.sources.tables import read_parquet
from hitmill.streaming.batches import foreach_batch_writer, parquet_stream_writer

FILE_LINES_SCHEMA = (
    "file_name string, line string, ip string, log_date date, time_of_day string, hour int, "
    "utc_offset string, url string, status string, response_time bigint"
)
REQUESTS_SCHEMA = (
    "line_id bigint, server_name string, ip string, time_of_day string, hour int, url string, "
    "status string, response_time bigint, shipped_on date"
)


def stream_log_folder(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    progress_path: str,
    layout: Layout = COMMON_LAYOUT,
    max_file_age: timedelta = UNLIMITED_FILE_AGE,
) -> DataStreamWriter:
    """Append every line from ``read_log_stream``, with its file name and parsed fields."""
    parsed = parse_logs(
        read_log_stream(spark, log_path, max_file_age=max_file_age), FIELDS, layout
    )
    return parquet_stream_writer(parsed, table_path, progress_path)


def summarize_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Count total lines and lines valid for all reports, per file from ``stream_log_folder``."""
    is_complete = F.least(*(accepted_by(report) for report in REPORT_FIELDS))
    by_file = read_parquet(spark, table_path, FILE_LINES_SCHEMA).groupBy("file_name")
    return by_file.agg(
        F.count("*").alias("line_count"),
        F.count_if(is_complete).alias("complete_lines"),
    )


def stream_ingest_requests(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    progress_path: str,
    layout: Layout = COMMON_LAYOUT,
) -> DataStreamWriter:
    """Deduplicate shipped lines and append them to the table, quarantining those without a time.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict an ID from state.
    Lines are deduplicated against the table instead. Duplicates keep the original ``shipped_at``,
    so both outputs are partitioned by that date and a batch reads only its own dates and ID range.
    """

    def write_batch(batch_df: DataFrame, _: LoadId) -> None:
        write_valid_and_quarantined(
            batch_df, table_path, REQUESTS_SCHEMA, "shipped_on", quarantine_path
        )

    parsed = parse_logs(lines, get_required_fields(list(REPORT_FIELDS)), layout)
    validated = parsed.withColumn(
        "reason", F.when(F.col("time_of_day").isNull(), "no_time")
    )
    return foreach_batch_writer(validated, progress_path, write_batch)


def read_ingested_requests(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the parsed lines written by ``stream_ingest_requests``."""
    return read_parquet(spark, table_path, REQUESTS_SCHEMA).drop("shipped_on")

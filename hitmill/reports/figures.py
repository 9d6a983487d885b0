"""Aggregate the metrics for multiple reports in a single pass over the log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.clock import two_digit_text
from hitmill.reports.metrics import weighted_avg_time, total_time
from hitmill.sources.log_files import read_logs
from hitmill.sources.parsing import (
    COMMON_LAYOUT,
    REPORT_FIELDS,
    Layout,
    accepted_by,
    get_required_fields,
    parse_logs,
)
from hitmill.sources.tables import read_parquet

REPORTS = tuple(REPORT_FIELDS)
OVERALL_BUCKET = "all"
TABLE_SCHEMA = (
    "report string, entity string, bucket string, hits bigint, avg_time double"
)


def aggregate_report_metrics(
    lines: DataFrame, reports: Sequence[str] = REPORTS, layout: Layout = COMMON_LAYOUT
) -> DataFrame:
    """Aggregate ``hits`` and ``total_time`` per ``report``, ``entity`` and observed ``bucket``.

    Each line is parsed once and counted in every report it is valid for. The bucket is ``HH:mm:ss``
    in the URL report and ``HH`` in the others; only the latency report has a total time.
    """
    entries = F.array(
        *(F.when(accepted_by(report), _report_entry(report)) for report in reports)
    )
    return (
        parse_logs(lines, get_required_fields(reports), layout)
        .select(F.inline(entries))
        .filter(F.col("report").isNotNull())
        .groupBy("report", "entity", "bucket")
        .agg(F.count("*").alias("hits"), total_time())
    )


def select_report_metrics(metrics: DataFrame, report: str) -> DataFrame:
    """Select one report from ``aggregate_report_metrics``, with the columns its renderer needs."""
    entity_col, bucket_col = REPORT_FIELDS[report][:2]
    return metrics.filter(F.col("report") == report).select(
        F.col("entity").alias(entity_col),
        F.col("bucket")
        .try_cast("int" if bucket_col == "hour" else "string")
        .alias(bucket_col),
        "hits",
        "total_time",
    )


def build_report_tables(lines: DataFrame, layout: Layout = COMMON_LAYOUT) -> DataFrame:
    """Return the metrics of all four reports, with a per-entity rollup in the bucket ``all``."""
    return (
        aggregate_report_metrics(lines, REPORTS, layout)
        .withColumn("bucket", F.explode(F.array("bucket", F.lit(OVERALL_BUCKET))))
        .groupBy("report", "entity", "bucket")
        .agg(F.sum("hits").alias("hits"), weighted_avg_time().alias("avg_time"))
    )


def write_report_tables(
    spark: SparkSession, log_path: str, out_path: str, layout: Layout = COMMON_LAYOUT
) -> None:
    """Write ``build_report_tables`` output to a new folder as Parquet, partitioned by report.

    Use this for logs with too many clients and URLs to write one file for each.
    """
    build_report_tables(read_logs(spark, log_path), layout).write.partitionBy(
        "report"
    ).parquet(out_path)


def read_report_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_report_tables``."""
    return read_parquet(spark, path, TABLE_SCHEMA)


def _report_entry(report: str) -> Column:
    entity_col, bucket_col, *measure_cols = REPORT_FIELDS[report]
    bucket_text = (
        two_digit_text(F.col("hour")) if bucket_col == "hour" else F.col(bucket_col)
    )
    response_time = F.col("response_time") if measure_cols else F.lit(None)
    return F.struct(
        F.lit(report).alias("report"),
        F.col(entity_col).alias("entity"),
        bucket_text.alias("bucket"),
        response_time.cast("long").alias("response_time"),
    )

"""Read written reports back as raw lines or parsed metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import HOURS_PER_DAY
from hitmill.operators.ordered import SLICE, running_sums
from hitmill.reports.folders import ReportFolder
from hitmill.sinks.named_files import list_named_files, read_named_files

_PER_SECOND_LINE_PATTERN = r"^\d{2}:\d{2}:\d{2}\t\d+\z"


def list_report_files(spark: SparkSession, folder: ReportFolder) -> DataFrame:
    """List each report ``file`` in a folder, excluding markers and the client list."""
    return list_named_files(spark, folder).filter(F.col("file").endswith(".txt"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder as ``file``, ``line_no`` (zero-based per file) and ``line``."""
    folder = ReportFolder(spark, path)
    folder.require_readable()
    return read_named_files(list_report_files(spark, folder), folder)


def read_ip_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a client list, which may span several files, as zero-based ``line_no`` and ``line``."""
    lines = spark.read.text(path).select(
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias(SLICE),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    numbered = running_sums(lines, [], ["position"], {"place": F.lit(1)})
    return numbered.select((F.col("place") - 1).alias("line_no"), "line")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key`` and ``hits`` from every header of a status, client or URL report."""
    headers = read_report(spark, path).filter(_is_header())
    return headers.select(
        _parse_label().alias("key"), _parse_value().cast("long").alias("hits")
    )


def read_latency_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse each line of a latency report into ``label`` (a URL or hour range) and ``avg_time``."""
    return read_report(spark, path).select(
        "file",
        "line_no",
        _parse_label().alias("label"),
        _parse_value().cast("double").alias("avg_time"),
    )


def read_url_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a URL report into ``url``, ``time_of_day`` (null for headers) and ``hits``.

    Evaluation fails on a malformed line or a block whose per-second hits do not sum to its header.
    """
    hits = F.col("hits")
    balance = F.sum(F.when(_is_header(), -hits).otherwise(hits))
    lines = (
        _with_block_key(read_report(spark, path))
        .withColumn("hits", _parse_value().try_cast("long"))
        .withColumn("balance", balance.over(Window.partitionBy("file", "key")))
    )
    is_well_formed = hits.isNotNull() & (
        _is_header() | F.col("line").rlike(_PER_SECOND_LINE_PATTERN)
    )
    error_message = F.concat(
        F.lit("a block is malformed or does not sum to its header in "), "file"
    )
    is_valid = F.when(is_well_formed & (F.col("balance") == 0), True).otherwise(
        F.raise_error(error_message)
    )
    return lines.filter(is_valid).select(
        F.col("key").alias("url"),
        F.when(~_is_header(), _parse_label()).alias("time_of_day"),
        hits,
    )


def read_ip_hour_counts(files: DataFrame, folder: ReportFolder) -> DataFrame:
    """Read non-zero ``hits`` per ``ip`` and ``hour`` from the ``files`` found in a client report."""
    hour_lines = _with_block_key(read_named_files(files, folder)).filter(~_is_header())
    return hour_lines.select(
        F.col("key").alias("ip"),
        (F.col("line_no") % (1 + HOURS_PER_DAY) - 1).alias("hour"),
        _parse_value().cast("long").alias("hits"),
    ).filter(F.col("hits") > 0)


def describe_report(spark: SparkSession, path: str) -> DataFrame:
    """Summarize a written report in one row: ``headers``, ``line_count`` and ``header_sum``."""
    header_value = F.when(_is_header(), _parse_value().cast("double"))
    return read_report(spark, path).select(
        F.count(header_value).alias("headers"),
        F.count("*").alias("line_count"),
        F.coalesce(F.sum(header_value), F.lit(0.0)).alias("header_sum"),
    )


def _is_header() -> Column:
    """Check if ``line`` is a block header. Keys may contain tabs, but only headers end in one."""
    return F.col("line").endswith("\t")


def _parse_label() -> Column:
    """Extract a header's key, which may contain colons, or the hour or second of a detail line."""
    key = F.regexp_extract("line", r"(?s)^(.*):", 1)
    return F.when(_is_header(), key).otherwise(F.substring_index("line", "\t", 1))


def _parse_value() -> Column:
    """Extract the count or mean from a line as a string."""
    header_value = F.rtrim(F.substring_index("line", ":", -1), F.lit("\t"))
    return F.when(_is_header(), header_value).otherwise(
        F.substring_index("line", "\t", -1)
    )


def _with_block_key(lines: DataFrame) -> DataFrame:
    running_window = (
        Window.partitionBy("file")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_key = F.last(F.when(_is_header(), _parse_label()), ignorenulls=True)
    return lines.withColumn("key", latest_key.over(running_window))

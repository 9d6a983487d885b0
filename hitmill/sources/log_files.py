"""Read plain or compressed log files as one row per line."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.filesystem import NO_CHECKSUM_CONF

LARGE_ARCHIVE_BYTES = 128 * 1024 * 1024
UNLIMITED_FILE_AGE = timedelta(days=36_500)

_READ_OPTIONS = {
    # Otherwise Spark skips subdirectories or, if one is named like a partition, everything else.
    "recursiveFileLookup": "true",
    # By default, Spark still reads hidden files whose names contain "=".
    "pathGlobFilter": "[!_.]*",
    # Skipping a corrupt archive would silently drop data from every report.
    "ignoreCorruptFiles": "false",
    # On a mounted disk, Hadoop's checksum file lookup fails for names that contain a colon.
    **NO_CHECKSUM_CONF,
}


def read_logs(
    spark: SparkSession, path: str, large_archive_bytes: int = LARGE_ARCHIVE_BYTES
) -> DataFrame:
    """Recursively read a file, directory or glob into rows of ``file_name`` and ``line``.

    Hidden files and in-progress Hadoop copies (``*._COPYING_``) are skipped. Lines may end in LF,
    CRLF or CR, a byte-order mark is stripped, and invalid UTF-8 is replaced with U+FFFD. A missing
    path or a corrupt archive raises an error.

    Gzip files are not splittable, so each is decompressed by a single task. Lines from those larger
    than ``large_archive_bytes`` are rebalanced across tasks so that parsing still runs in parallel.
    """
    text_df = read_log_text(spark, path)
    is_large_archive = F.col("_metadata.file_name").endswith(".gz") & (
        F.col("_metadata.file_size") > large_archive_bytes
    )
    rebalanced_df = _to_file_lines(text_df.filter(is_large_archive)).hint("rebalance")
    return _to_file_lines(text_df.filter(~is_large_archive)).union(rebalanced_df)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the same files as ``read_logs``, with the raw ``value`` and ``_metadata`` columns."""
    return spark.read.options(**_READ_OPTIONS).text(path)


def read_log_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    max_file_age: timedelta = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream lines from files arriving under ``path``, with the same schema as ``read_logs``.

    Rotated files keep their original modification time, so by default there is no age limit and
    Spark tracks every file name. ``max_file_age`` bounds that state: files older than the newest
    by more than this age are evicted, and ignored if they arrive late.
    """
    reader = spark.readStream.options(**_READ_OPTIONS)
    reader = reader.option("maxFileAge", f"{max_file_age.total_seconds():.0f}s")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_file_lines(reader.text(path))


def _to_file_lines(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes the file name. Escape "+" so url_decode does not turn it into a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(
        file_name.alias("file_name"), F.make_valid_utf8("value").alias("line")
    )

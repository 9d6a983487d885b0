"""Compaction of many small rotated logs into a few compressed files per day."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.filesystem import HadoopDirectory
from hitmill.sources.log_files import read_log_text, read_logs
from hitmill.sources.parsing import COMMON_LAYOUT, Layout, parse_logs

UNDATED_PARTITION = "undated"
LINES_PER_FILE = 5_000_000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_BOM_LINES_PER_FILE = 10_000


def archive_logs(
    spark: SparkSession,
    log_path: str,
    out_path: str,
    layout: Layout = COMMON_LAYOUT,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Copy every line, unchanged, to gzip files under a new ``out_path``, partitioned by ``day``.

    The archive, and each of its partitions, can be read like any log directory. The number of
    files per day scales with its volume. Line counts per day are reconciled with the source after
    writing, and a mismatch raises ``OSError``.
    """
    if HadoopDirectory(spark, out_path).exists():
        raise FileExistsError(f"the output folder {out_path} already exists")
    day = F.coalesce(F.col("log_date").cast("string"), F.lit(UNDATED_PARTITION)).alias(
        "day"
    )
    lines = parse_logs(read_logs(spark, log_path), ["log_date"], layout).select(
        day, "line"
    )
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    source_counts = (
        lines.groupBy("day").agg(F.count("*"), F.count_if(has_bom)).collect()
    )

    _append_gzip_text(
        lines.filter(~has_bom).hint("rebalance", "day"), out_path, lines_per_file
    )
    if max_bom_lines := max((bom_count for *_, bom_count in source_counts), default=0):
        _append_gzip_text(
            _prepend_bom_lines(lines.filter(has_bom), max_bom_lines),
            out_path,
            rows_per_file=1,
        )

    written_counts = read_archive(spark, out_path).groupBy("day").count().collect()
    if mismatches := {row[:2] for row in source_counts} ^ {
        row[:2] for row in written_counts
    }:
        days = ", ".join(sorted({day for day, _ in mismatches}))
        raise OSError(
            f"the archive at {out_path} does not hold the source's lines of {days}"
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive into ``day`` and ``line`` columns."""
    day = F.regexp_extract("_metadata.file_path", r"/day=([^/]+)/[^/]+$", 1)
    return read_log_text(spark, path).select(
        day.alias("day"), F.col("value").alias("line")
    )


def _prepend_bom_lines(lines: DataFrame, max_lines_per_day: int) -> DataFrame:
    """Concatenate BOM-prefixed lines into one row per output file and prepend an extra BOM.

    Readers strip a file's leading byte-order mark, so the extra one keeps the first line intact.
    """
    num_files = math.ceil(max_lines_per_day / _BOM_LINES_PER_FILE)
    bucketed = lines.withColumn(
        "file", F.pmod(F.xxhash64("line", F.spark_partition_id()), num_files)
    )
    text = F.concat(F.lit(_BYTE_ORDER_MARK), F.array_join(F.collect_list("line"), "\n"))
    return bucketed.groupBy("day", "file").agg(text.alias("text")).drop("file")


def _append_gzip_text(df: DataFrame, path: str, rows_per_file: int) -> None:
    writer = df.write.mode("append").option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy("day").text(path, compression="gzip")

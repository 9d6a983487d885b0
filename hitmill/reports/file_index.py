"""Map URLs and clients to their files in a report folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.labels import report_file_name
from hitmill.functions.nulls import all_not_null
from hitmill.operators.ordered import running_sums, slice_by_range
from hitmill.sources.tables import read_requests


def report_files(requests: DataFrame, key_col: str) -> DataFrame:
    """Return each distinct non-null value of ``key_col`` with the name of its report ``file``."""
    keys = requests.filter(all_not_null(key_col)).select(key_col).distinct()
    return keys.withColumn("file", report_file_name(F.col(key_col)))


def report_file_names(requests: DataFrame) -> DataFrame:
    """Return each URL's ``file``, the ``urls_in_file`` count and its zero-based ``block_no``.

    Any number of long URLs can map to one file name, so they are numbered in range slices to
    avoid skew.
    """
    sliced = slice_by_range(report_files(requests, "url"), ["file", "url"])
    numbered = running_sums(
        sliced,
        ["file"],
        ["url"],
        sums={"place": F.lit(1)},
        totals={"urls_in_file": "place"},
    )
    return numbered.select(
        "url", "file", "urls_in_file", (F.col("place") - 1).alias("block_no")
    )


def query_report_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report file and block number of each URL in the typed requests."""
    return report_file_names(read_requests(spark, data_dir))


def query_report_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report file of each client in the typed requests."""
    return report_files(read_requests(spark, data_dir), "ip")

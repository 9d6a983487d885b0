"""Merge URL reports from multiple periods when the source logs are no longer available."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.plans.lineage import checkpoint
from hitmill.reports.figures import OVERALL_BUCKET
from hitmill.reports.folders import ReportFolder, write_report
from hitmill.reports.reading import read_url_report
from hitmill.reports.rendering import render_urls


def merge_url_reports(
    spark: SparkSession, paths: Sequence[str], out_path: str
) -> DataFrame:
    """Sum the URL reports at ``paths``, write the result to a new folder and return its metrics.

    Returns one row per ``url`` and ``bucket`` (a second of the day or ``all``) with its ``hits``
    and the number of source ``folders``. A corrupt report raises before anything is written.
    """
    if not paths:
        raise ValueError("name at least one report folder to merge")
    ReportFolder(spark, out_path).require_new()
    all_reports = functools.reduce(
        DataFrame.union, (read_url_report(spark, path) for path in paths)
    )
    merged = checkpoint(
        all_reports.groupBy("url", "time_of_day").agg(
            F.sum("hits").alias("hits"), F.count("*").cast("int").alias("folders")
        )
    )
    write_report(render_urls(merged.filter(all_not_null("time_of_day"))), out_path)
    bucket = F.coalesce("time_of_day", F.lit(OVERALL_BUCKET))
    return merged.select("url", bucket.alias("bucket"), "hits", "folders")

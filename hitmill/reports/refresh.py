"""Incrementally refresh an existing client report without reprocessing its source logs.

A refresh first stages the final counts for the affected files in a write-ahead journal inside the
report folder, then overwrites those files using only the journal. The second step is idempotent,
so a refresh interrupted at any point never double-counts a line.
Unapplied refreshes have a marker in a pending directory, so recovery never scans completed ones.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.filesystem import HadoopDirectory
from hitmill.functions.labels import report_file_name
from hitmill.reports.folders import CLIENT_LIST, ReportFolder
from hitmill.reports.metrics import ip_hour_counts
from hitmill.reports.reading import read_ip_hour_counts, read_totals
from hitmill.reports.rendering import render_ips
from hitmill.sources.parsing import COMMON_LAYOUT, Layout, extract_ip
from hitmill.sources.tables import read_parquet

_JOURNAL_DIR = "_refreshes"
_PENDING = "_pending"
_APPLIED = "applied"
_PLAN_SCHEMA = "ip string, hour int, hits_before bigint, hits bigint"


def refresh_ip_report(
    lines: DataFrame, path: str, delivery_id: str, layout: Layout = COMMON_LAYOUT
) -> DataFrame:
    """Merge new ``lines`` into the client report at ``path``, opening only the affected files.

    ``delivery_id`` is the idempotency key: reapplying the same ID is a no-op. Returns one row per
    client in the delivery, with its ``action`` (``created`` or ``rewritten``) and its total hits
    before and after the refresh.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", delivery_id, re.ASCII):
        raise ValueError(
            f"{delivery_id!r} cannot name a delivery; use letters, digits and ._-"
        )
    spark = lines.sparkSession
    report = ReportFolder(spark, path)
    report.require_readable()
    journal_dir = HadoopDirectory(spark, report.child(_JOURNAL_DIR))
    # Staging reads the current report files, so finish any interrupted refresh first.
    for pending_id in HadoopDirectory(spark, journal_dir.child(_PENDING)).names():
        if not pending_id.startswith("."):
            _commit_refresh(spark, report, journal_dir, pending_id)
    applied_marker = f"{delivery_id}/{_APPLIED}"
    if not journal_dir.exists(applied_marker):
        _stage_refresh(
            report, journal_dir, delivery_id, ip_hour_counts(extract_ip(lines, layout))
        )
        _commit_refresh(spark, report, journal_dir, delivery_id)

    action = F.when(F.col("hits_before") == 0, "created").otherwise("rewritten")
    return _changed_totals(
        _read_staged_counts(spark, journal_dir, journal_dir.read_text(applied_marker))
    ).select("ip", action.alias("action"), "hits_before", "hits")


def with_unchanged_clients(changes: DataFrame, path: str) -> DataFrame:
    """Add the report's unchanged clients to a refresh result, with the action ``kept``."""
    totals = read_totals(changes.sparkSession, path).withColumnRenamed("key", "ip")
    return totals.join(changes.drop("hits"), "ip", "left").select(
        "ip",
        F.coalesce("action", F.lit("kept")).alias("action"),
        F.coalesce("hits_before", "hits").alias("hits_before"),
        "hits",
    )


def _stage_refresh(
    report: ReportFolder,
    journal_dir: HadoopDirectory,
    delivery_id: str,
    new_counts: DataFrame,
) -> None:
    spark = new_counts.sparkSession
    attempt_dir = f"{delivery_id}/{uuid.uuid4().hex}"
    new_counts.persist()
    try:
        affected_files = new_counts.select(report_file_name(F.col("ip")).alias("file"))
        # Other clients may share these files, so their blocks must be rewritten too.
        existing_counts = read_ip_hour_counts(affected_files, report).withColumn(
            "hits_before", F.col("hits")
        )
        merged_counts = (
            existing_counts.unionByName(new_counts.withColumn("hits_before", F.lit(0)))
            .groupBy("ip", "hour")
            .agg(F.sum("hits_before").alias("hits_before"), F.sum("hits").alias("hits"))
        )
        merged_counts.write.parquet(journal_dir.child(f"{attempt_dir}/counts"))
    finally:
        new_counts.unpersist()

    totals = _changed_totals(_read_staged_counts(spark, journal_dir, attempt_dir))
    clients = totals.filter(F.col("hits_before") == 0).select("ip")
    if not clients.isEmpty():
        if not report.has_manifest():
            # A client list written by another tool cannot be appended to, so rewrite it in full.
            existing_clients = spark.read.text(report.child(CLIENT_LIST))
            clients = clients.union(
                existing_clients.select(F.substring_index("value", "\t", 1))
            )
        clients.write.parquet(journal_dir.child(f"{attempt_dir}/clients"))
    HadoopDirectory(spark, journal_dir.child(_PENDING)).create_text(
        delivery_id, attempt_dir
    )


def _commit_refresh(
    spark: SparkSession,
    report: ReportFolder,
    journal_dir: HadoopDirectory,
    delivery_id: str,
) -> None:
    attempt_dir = journal_dir.read_text(f"{_PENDING}/{delivery_id}")
    report.write_files(render_ips(_read_staged_counts(spark, journal_dir, attempt_dir)))
    if journal_dir.exists(f"{attempt_dir}/clients"):
        clients = read_parquet(
            spark, journal_dir.child(f"{attempt_dir}/clients"), "ip string"
        )
        if report.has_manifest():
            report.add_clients(clients)
        else:
            report.write_client_list(clients)
    journal_dir.rename(f"{_PENDING}/{delivery_id}", f"{delivery_id}/{_APPLIED}")


def _read_staged_counts(
    spark: SparkSession, journal_dir: HadoopDirectory, attempt_dir: str
) -> DataFrame:
    return read_parquet(spark, journal_dir.child(f"{attempt_dir}/counts"), _PLAN_SCHEMA)


def _changed_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("ip").agg(
        F.sum("hits_before").alias("hits_before"), F.sum("hits").alias("hits")
    )
    return totals.filter(F.col("hits") > F.col("hits_before"))

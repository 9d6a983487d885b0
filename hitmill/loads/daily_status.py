"""Incremental table of daily status counts; late data rewrites only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.sinks.commits import LoadId
from hitmill.sinks.merged_table import MergedTable
from hitmill.sources.parsing import COMMON_LAYOUT, Layout, extract_fields

# "delivery" is the last delivery that updated the day; "added" is the hits it added to the row.
SCHEMA = "log_date date, status string, hits bigint, added bigint, delivery string"


def apply_delivery(
    lines: DataFrame, path: str, delivery_id: str, layout: Layout = COMMON_LAYOUT
) -> list[str]:
    """Merge status counts from ``lines`` by log date, however late, and return the days written.

    Idempotent: reapplying a ``delivery_id`` is a no-op.
    """
    counts = (
        extract_fields(lines, ["log_date", "hour", "status"], layout)
        .groupBy("log_date", "status")
        .agg(F.count("*").alias("hits"))
        .withColumns({"added": F.col("hits"), "delivery": F.lit(delivery_id)})
    )
    return _table(lines.sparkSession, path, delivery_id).merge(
        LoadId(delivery_id), counts
    )


def read_daily_status(spark: SparkSession, path: str) -> DataFrame:
    """Return ``hits`` per day and status.

    ``added`` and ``day_rewritten`` describe the changes made by the latest delivery.
    """
    table = _table(spark, path)
    is_rewritten = F.col("delivery") == table.last_load()
    added = F.when(is_rewritten, F.col("added")).otherwise(0)
    return table.read().select(
        "log_date",
        "status",
        "hits",
        added.alias("added"),
        is_rewritten.alias("day_rewritten"),
    )


def _table(
    spark: SparkSession, path: str, delivery_id: str | None = None
) -> MergedTable:
    def aggregate_counts(counts: DataFrame) -> DataFrame:
        added_hits = F.when(F.col("delivery") == delivery_id, F.col("added")).otherwise(
            0
        )
        return counts.groupBy("log_date", "status").agg(
            F.sum("hits").alias("hits"),
            F.sum(added_hits).alias("added"),
            F.lit(delivery_id).alias("delivery"),
        )

    return MergedTable(spark, path, SCHEMA, "log_date", aggregate_counts)

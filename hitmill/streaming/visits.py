"""Streaming sessionization of typed requests that arrive in ``shipped_at`` order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.analytics.visits import SESSION_TIMEOUT
from hitmill.filesystem import HadoopDirectory
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import wide_sum
from hitmill.sources.tables import read_parquet
from hitmill.streaming.batches import (
    MAX_DELAY,
    from_event_time,
    format_interval,
    on_time_events,
    parquet_stream_writer,
)

VISITS_SCHEMA = "ip string, start_at timestamp_ntz, end_at timestamp_ntz, hits bigint, total_bytes bigint"

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def stream_ip_visits(
    requests: DataFrame,
    table_path: str,
    progress_path: str,
    gap: timedelta = SESSION_TIMEOUT,
    max_delay: timedelta = MAX_DELAY,
) -> DataStreamWriter:
    """Append each visit once no on-time request can extend it, then evict it from state.

    Session windows are merged before the shuffle to limit skew: a hot key such as a proxy reaches
    its task as a few partial sessions instead of as individual requests.
    """
    sessions = (
        on_time_events(requests.filter(all_not_null("ip")), max_delay)
        .groupBy("ip", F.session_window("event_time", format_interval(gap)))
        .agg(
            F.count("*").alias("count"),
            wide_sum(F.coalesce("body_bytes", F.lit(0))).alias("sum"),
        )
    )
    visits = _sessions_to_visits(sessions, gap)
    return parquet_stream_writer(
        visits, table_path, progress_path, {_MERGE_BEFORE_SHUFFLE: "true"}
    )


def read_ip_visits(
    spark: SparkSession,
    table_path: str,
    progress_path: str,
    gap: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Read closed visits plus open ones from the state store; the stream must be between batches."""
    closed_visits = read_parquet(spark, table_path, VISITS_SCHEMA)
    if not HadoopDirectory(spark, progress_path).exists("state"):
        return closed_visits
    open_sessions = (
        spark.read.format("statestore").load(progress_path).select("value.*")
    )
    return closed_visits.unionByName(_sessions_to_visits(open_sessions, gap))


def _sessions_to_visits(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Convert sessions that use the state store's column names to the visits schema."""
    return sessions.select(
        "ip",
        from_event_time(F.col("session_window.start")).alias("start_at"),
        (from_event_time(F.col("session_window.end")) - F.lit(gap)).alias("end_at"),
        F.col("count").alias("hits"),
        F.col("sum").try_cast("long").alias("total_bytes"),
    )

"""Event-time monitoring of typed requests that arrive in ``shipped_at`` order.

Both windowed jobs run in update mode, so open windows can be read too. The watermark evicts a
window's state once no on-time request can fall into it.
"""

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions.nulls import all_not_null
from hitmill.functions.status import is_server_error
from hitmill.operators.ordered import top_n_per_group
from hitmill.sinks.commits import LoadId
from hitmill.sinks.merged_table import MergedTable
from hitmill.streaming.batches import (
    MAX_DELAY,
    foreach_batch_writer,
    from_event_time,
    format_interval,
    is_on_time,
    merge_updates,
    on_time_events,
    parquet_stream_writer,
)

TOP_URLS = 5

_WINDOWS_SCHEMA = (
    "server_name string, window_start timestamp_ntz, hits bigint, errors bigint, "
    "avg_time double, day date"
)
_RANKING_SCHEMA = (
    "hour_start timestamp_ntz, place int, url string, hits bigint, day date"
)


def stream_error_monitoring(
    requests: DataFrame,
    table_path: str,
    late_path: str,
    progress_path: str,
    max_delay: timedelta = MAX_DELAY,
) -> list[DataStreamWriter]:
    """Return the error-window and late-request writers; every row goes to one of the two."""
    jobs = {
        "windows": (stream_error_windows, table_path),
        "late": (stream_late_requests, late_path),
    }
    return [
        job(requests, path, posixpath.join(progress_path, name), max_delay=max_delay)
        for name, (job, path) in jobs.items()
    ]


def stream_error_windows(
    requests: DataFrame,
    table_path: str,
    progress_path: str,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    max_delay: timedelta = MAX_DELAY,
) -> DataStreamWriter:
    """Maintain request count, error count and mean response time per server and sliding window.

    Use ``stream_error_monitoring`` to also capture the rows that this job filters out.
    """

    def upsert_batch(updates: DataFrame, load_id: LoadId) -> None:
        windows = _with_window_start(updates, "window_start")
        merge_updates(
            _windows_table(updates.sparkSession, table_path), load_id, windows
        )

    window = F.window("event_time", format_interval(length), format_interval(slide))
    window_metrics = (
        on_time_events(requests, max_delay)
        .groupBy("server_name", window)
        .agg(
            F.count("*").alias("hits"),
            F.count_if(is_server_error(F.col("status"))).alias("errors"),
            F.avg("response_time").alias("avg_time"),
        )
    )
    return foreach_batch_writer(window_metrics, progress_path, upsert_batch).outputMode(
        "update"
    )


def stream_late_requests(
    requests: DataFrame,
    late_path: str,
    progress_path: str,
    max_delay: timedelta = MAX_DELAY,
) -> DataStreamWriter:
    """Append the requests that the event-time jobs exclude: late, early or missing a timestamp."""
    return parquet_stream_writer(
        requests.filter(~is_on_time(max_delay)), late_path, progress_path
    )


def read_error_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the closed and open windows written by ``stream_error_windows``."""
    return _windows_table(spark, table_path).read().drop("day")


def stream_top_urls(
    requests: DataFrame,
    table_path: str,
    progress_path: str,
    size: int = TOP_URLS,
    max_delay: timedelta = MAX_DELAY,
) -> DataStreamWriter:
    """Maintain an exact ranking of the most requested URLs for each calendar hour.

    Counts only increase, so an hour's new top N is a subset of its stored top N and updated URLs.
    """

    def upsert_ranking(updates: DataFrame, load_id: LoadId) -> None:
        candidates = _rank_top_urls(_with_window_start(updates, "hour_start"), size)
        merge_updates(
            _ranking_table(updates.sparkSession, table_path, size), load_id, candidates
        )

    hourly_counts = (
        on_time_events(requests.filter(all_not_null("url")), max_delay)
        .groupBy(F.window("event_time", "1 hour"), "url")
        .agg(F.count("*").alias("hits"))
    )
    return foreach_batch_writer(
        hourly_counts, progress_path, upsert_ranking
    ).outputMode("update")


def read_top_urls(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the rankings written by ``stream_top_urls``, including the current hour."""
    return _ranking_table(spark, table_path).read().drop("day")


def _with_window_start(windows: DataFrame, column_name: str) -> DataFrame:
    start = from_event_time(F.col("window.start"))
    return windows.withColumns({column_name: start, "day": start.cast("date")}).drop(
        "window"
    )


def _rank_top_urls(counts: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(counts, ["hour_start"], [F.desc("hits"), "url"], size)


def _windows_table(spark: SparkSession, path: str) -> MergedTable:
    def keep_max_hits(windows: DataFrame) -> DataFrame:
        return windows.groupBy("day", "server_name", "window_start").agg(
            *(
                F.max_by(name, "hits").alias(name)
                for name in ("hits", "errors", "avg_time")
            )
        )

    return MergedTable(spark, path, _WINDOWS_SCHEMA, "day", keep_max_hits)


def _ranking_table(spark: SparkSession, path: str, size: int = TOP_URLS) -> MergedTable:
    def rerank(candidates: DataFrame) -> DataFrame:
        latest_counts = candidates.groupBy("day", "hour_start", "url").agg(
            F.max("hits").alias("hits")
        )
        return _rank_top_urls(latest_counts, size)

    return MergedTable(spark, path, _RANKING_SCHEMA, "day", rerank)

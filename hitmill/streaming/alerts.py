"""Alerts on clients with consecutive failed requests, such as scanners and brute-force attacks.

A per-client state function would send all of a proxy's requests to one task. To avoid that skew,
state is kept in a table holding the first few requests of each open streak. Each batch is processed
in time slices together with its clients' open streaks, and updates state only for those clients.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions.clock import to_epoch_micros
from hitmill.functions.nulls import all_not_null
from hitmill.functions.status import is_client_error
from hitmill.operators.ordered import running_sums, slice_by_time, top_n_per_group
from hitmill.sinks.append import append_batch
from hitmill.sinks.commits import LoadId
from hitmill.sinks.layered_table import LayeredTable
from hitmill.sources.tables import read_parquet
from hitmill.streaming.batches import foreach_batch_writer

ALERTS_SCHEMA = (
    "request_id bigint, ip string, shipped_at timestamp_ntz, first_request_id bigint"
)

_ORDER = ("shipped_at", "request_id")
_STATE_SCHEMA = "ip string, batch bigint, failures array<struct<shipped_at: timestamp_ntz, request_id: bigint>>"


def stream_failure_alerts(
    requests: DataFrame, alerts_path: str, progress_path: str, streak: int = 5
) -> DataStreamWriter:
    """Append one alert whenever a client reaches ``streak`` consecutive client errors.

    Requests must arrive ordered by ``shipped_at`` and then ``request_id``; duplicates count once.
    Streaks persist across batches and never time out. State is committed last, so a batch that is
    replayed after a crash starts from the same state and emits the same alerts.
    """
    state_path = posixpath.join(progress_path, "open-streaks")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        state_table = LayeredTable(
            batch_df.sparkSession, state_path, _STATE_SCHEMA, _latest_streaks
        )
        if state_table.has_applied(load_id):
            return
        open_streaks = state_table.read(only=batch_df.select("ip").distinct())
        prior_failures = open_streaks.select(
            "ip", F.inline("failures"), F.lit(True).alias("failed")
        )
        outcomes = batch_df.withColumn("is_new", F.lit(True)).union(
            prior_failures.persist().withColumn("is_new", F.lit(False))
        )
        first_failures = _first_failures_per_streak(outcomes, streak).persist()
        try:
            alerts = first_failures.filter(
                (F.col("place") == streak) & F.col("is_new")
            ).select("request_id", "ip", "shipped_at", "first_request_id")
            append_batch(alerts, alerts_path, ["request_id"], load_id.sequence)
            state_updates = _changed_streaks(
                prior_failures, first_failures.filter("is_open")
            )
            state_table.merge(
                load_id, state_updates.withColumn("batch", F.lit(load_id.sequence))
            )
        finally:
            first_failures.unpersist()
            prior_failures.unpersist()
        state_table.compact_tiers()

    request_outcomes = requests.filter(all_not_null("ip", "status")).select(
        "ip", *_ORDER, is_client_error(F.col("status")).alias("failed")
    )
    return foreach_batch_writer(request_outcomes, progress_path, process_batch)


def read_failure_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read the alerts, each with the request that triggered it and its streak's first request ID."""
    return read_parquet(spark, alerts_path, ALERTS_SCHEMA)


def _changed_streaks(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the ``failures`` in each client's open streak, or an empty array if it has ended."""
    failures = current_df.select("ip", F.struct(*_ORDER).alias("failure"))
    combined = failures.unionByName(previous_df.select("ip"), allowMissingColumns=True)
    return combined.groupBy("ip").agg(F.collect_list("failure").alias("failures"))


def _latest_streaks(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch", "failures")).alias("latest")
    return states.groupBy("ip").agg(latest).select("ip", "latest.*")


def _first_failures_per_streak(outcomes: DataFrame, streak_length: int) -> DataFrame:
    """Return the first ``streak_length`` failures per streak, keyed by IP and prior success count."""
    deduplicated = outcomes.groupBy("ip", *_ORDER, "failed").agg(
        F.every("is_new").alias("is_new")
    )
    is_new_success = F.col("is_new") & ~F.col("failed")
    with_counts = running_sums(
        slice_by_time(deduplicated, to_epoch_micros(F.col("shipped_at"))),
        ["ip"],
        _ORDER,
        sums={"successes": is_new_success.cast("long")},
        totals={"all_successes": "successes"},
    )
    first_id = F.first("request_id").over(
        Window.partitionBy("ip", "successes").orderBy("place")
    )
    return top_n_per_group(
        with_counts.filter("failed"), ["ip", "successes"], _ORDER, streak_length
    ).withColumns(
        {
            "first_request_id": first_id,
            "is_open": F.col("successes") == F.col("all_successes"),
        }
    )

"""Reliability analytics: peak concurrency, logging gaps, outages and broken URLs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    floor_micros,
    from_epoch_micros,
    to_micros,
)
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import wide_sum
from hitmill.functions.status import HTTP_NOT_FOUND, HTTP_OK, is_server_error
from hitmill.operators.joins import Lookup, broadcast_if_small
from hitmill.operators.ordered import TIME_SLICE, argmax, running_sums, slice_by_time
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import deduplicate_requests, read_requests

_MICROS_PER_MILLI = 1_000

# Upper bound far beyond any real timestamp. End times of extremely long requests are clamped to
# it to avoid 64-bit overflow, and the excess is added back to the busy time.
_MAX_EPOCH_MICROS = 2**62


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute each server's peak in-flight requests, when it first peaked, and its busy time.

    Uses a sweep line over request start and end events, with one time slice per task.
    """
    start = to_epoch_micros(F.col("logged_at"))
    response_time = F.col("response_time")
    end = F.least(
        F.try_add(start, F.try_multiply(response_time, F.lit(_MICROS_PER_MILLI))),
        F.lit(_MAX_EPOCH_MICROS),
    )
    excess_micros = F.greatest(
        response_time.cast("double") * _MICROS_PER_MILLI + start - _MAX_EPOCH_MICROS,
        F.lit(0.0),
    )
    events = F.array(
        F.struct(
            start.alias("instant"),
            F.lit(1).alias("change"),
            F.lit(0.0).alias("cut_off"),
        ),
        F.struct(
            end.alias("instant"),
            F.lit(-1).alias("change"),
            excess_micros.alias("cut_off"),
        ),
    )
    instant = F.col("instant")
    change = F.col("change")
    in_flight = F.col("in_flight")
    net_changes = (
        deduplicate_requests(
            requests.filter(response_time > 0),
            ["server_name", "logged_at", "response_time"],
        )
        .select("server_name", F.inline(events))
        .groupBy("server_name", "instant", "cut_off")
        .agg(F.sum(change).alias("change"))
    )
    concurrency_df = running_sums(
        slice_by_time(net_changes, instant),
        ["server_name"],
        [instant],
        {"in_flight": change},
    )
    # Busy time is the sum of the busy intervals' end times minus the sum of their start times.
    signed_boundary = F.when(
        change != 0, F.when(in_flight == 0, instant).when(in_flight == change, -instant)
    )
    busy_micros = wide_sum(signed_boundary).cast("double") + F.max("cut_off")
    return concurrency_df.groupBy("server_name").agg(
        F.max(in_flight).alias("peak"),
        from_epoch_micros(argmax(instant, in_flight)).alias("peak_at"),
        (busy_micros / MICROS_PER_SECOND).alias("busy_seconds"),
    )


def find_broken_urls(requests: DataFrame, min_misses: int = 3) -> DataFrame:
    """Find URLs that have returned 404 at least ``min_misses`` times since their last 200."""
    logged_at = F.col("logged_at")
    is_not_found = F.col("status") == HTTP_NOT_FOUND
    responses = requests.filter(F.col("status").isin(HTTP_OK, HTTP_NOT_FOUND)).filter(
        all_not_null("url", "logged_at")
    )
    candidates = (
        responses.groupBy("url")
        .agg(
            F.max(F.when(~is_not_found, logged_at)).alias("last_ok"),
            F.max(F.when(is_not_found, logged_at)).alias("last_miss"),
            F.count_if(is_not_found).alias("all_misses"),
        )
        .filter(
            (F.col("last_miss") > F.col("last_ok"))
            & (F.col("all_misses") >= min_misses)
        )
    )
    not_found_df = deduplicate_requests(
        responses.filter(is_not_found), ["url", "logged_at"], ["ip"]
    )
    return (
        Lookup(candidates, ["url"], weight="all_misses")
        .attach(not_found_df, spread_by="request_id")
        .filter(logged_at > F.col("last_ok"))
        .groupBy("url", "last_ok")
        .agg(
            F.min(logged_at).alias("first_miss"),
            F.count("*").alias("misses"),
            F.count_distinct("ip").alias("ips"),
        )
        .filter(F.col("misses") >= min_misses)
    )


def find_error_episodes(
    requests: DataFrame,
    slot: timedelta = timedelta(minutes=5),
    min_errors: int = 2,
    min_percent: int = 20,
) -> DataFrame:
    """Find outages: consecutive time slots that meet both the 5xx count and rate thresholds."""
    slot_start = F.col("slot_start")
    hits = F.col("hits")
    errors = F.col("errors")
    error_slots = (
        requests.filter(all_not_null("logged_at", "status"))
        .groupBy(
            floor_micros(to_epoch_micros(F.col("logged_at")), slot).alias("slot_start")
        )
        .agg(
            F.count("*").alias("hits"),
            F.count_if(is_server_error(F.col("status"))).alias("errors"),
        )
        .filter((errors >= min_errors) & (errors * 100 >= hits * min_percent))
    )
    # This unpartitioned window is bounded by the date range rather than by traffic volume:
    # at most 288 five-minute slots per day.
    episode_id = slot_start - F.row_number().over(Window.orderBy(slot_start)).cast(
        "long"
    ) * to_micros(slot)
    return (
        error_slots.withColumn("episode", episode_id)
        .groupBy("episode")
        .agg(
            from_epoch_micros(F.min(slot_start)).alias("start_at"),
            from_epoch_micros(F.max(slot_start) + to_micros(slot)).alias("end_at"),
            F.sum(hits).alias("hits"),
            F.sum(errors).alias("errors"),
        )
        .drop("episode")
    )


def server_silences(
    requests: DataFrame, longer_than: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find gaps in each server's log and count the requests other servers logged during them.

    ``other_hits`` distinguishes a server outage from low site traffic. It is the difference in the
    site-wide cumulative request count between a gap's boundaries, which avoids a range join of
    requests to gaps. Requests are counted per time slice, and per timestamp only in slices that
    contain a gap boundary.
    """
    instant = F.col("instant")
    valid_df = requests.filter(all_not_null("logged_at")).withColumn(
        "instant", to_epoch_micros(F.col("logged_at"))
    )
    # A qualifying gap cannot fit inside one slot, so only each slot's min and max times are needed.
    server_window = Window.partitionBy("server_name").orderBy("silent_to")
    gaps = (
        valid_df.groupBy("server_name", floor_micros(instant, longer_than))
        .agg(F.min(instant).alias("silent_to"), F.max(instant).alias("last"))
        .select(
            "server_name",
            F.lag("last").over(server_window).alias("silent_from"),
            "silent_to",
        )
        .filter(F.col("silent_to") - F.col("silent_from") > to_micros(longer_than))
    )
    gap_boundaries = F.array(
        F.struct(F.col("silent_from").alias("instant"), F.lit(-1).alias("sign")),
        F.struct((F.col("silent_to") - 1).alias("instant"), F.lit(1).alias("sign")),
    )
    boundary_events = checkpoint(
        gaps.select("*", F.inline(gap_boundaries), F.lit(0).alias("hits"))
    )
    slice_start = floor_micros(instant, TIME_SLICE)
    boundary_slices = broadcast_if_small(
        boundary_events.select(slice_start.alias("probed")).distinct()
    )
    time_bucket = F.when(all_not_null("probed"), instant).otherwise(slice_start)
    traffic = (
        valid_df.join(boundary_slices, slice_start == F.col("probed"), "left")
        .groupBy(time_bucket.alias("instant"))
        .agg(F.count_distinct("request_id").alias("hits"))
    )
    events = checkpoint(boundary_events.unionByName(traffic, allowMissingColumns=True))
    timeline = slice_by_time(events, instant, timedelta(seconds=1))
    return (
        running_sums(
            timeline, [], [instant, F.desc("hits")], {"hits_so_far": F.col("hits")}
        )
        .filter(all_not_null("sign"))
        .groupBy(
            "server_name",
            from_epoch_micros(F.col("silent_from")).alias("silent_from"),
            from_epoch_micros(F.col("silent_to")).alias("silent_to"),
        )
        .agg(F.sum(F.col("sign") * F.col("hits_so_far")).alias("other_hits"))
    )


def query_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrency and busy time of each server in the requests table."""
    return peak_concurrency(read_requests(spark, data_dir))


def query_broken_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs in the requests table that previously returned 200 and now return 404."""
    return find_broken_urls(read_requests(spark, data_dir))


def query_error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages detected in the requests table."""
    return find_error_episodes(read_requests(spark, data_dir))


def query_server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's logging gaps longer than one hour from the requests table."""
    return server_silences(read_requests(spark, data_dir))

"""Tests that estimates stay close to exact results on inputs large enough to fill the sketches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hitmill.analytics import sketches
from hitmill.functions.clock import timestamp_literal
from tests.helpers import BASE_TIME, make_df, make_requests_df, collect_sorted


def test_estimates_distinct_clients_per_url(spark):
    url = F.when(F.col("id") % 100_000 < 3, "").otherwise("hot")
    bulk_df = spark.range(200_000).select(url, (F.col("id") % 100_000).cast("string"))
    edge_cases_df = make_df(
        spark, "url string, ip string", [("", ""), ("", None), (None, "1")]
    )
    rare_row, hot_row = collect_sorted(
        sketches.approx_url_clients(edge_cases_df.union(bulk_df))
    )
    assert rare_row == ("", 7, 4)
    assert hot_row == ("hot", 199_994, pytest.approx(99_997, rel=0.03))


def test_rolling_client_counts_use_calendar_windows_across_loads(spark, tmp_path):
    for load_index, (day_offset, first_id) in enumerate(
        [(0, 0), (6, 10_000), (7, 10_000), (7, 20_000)]
    ):
        requests = spark.range(first_id, first_id + 20_000).select(
            F.col("id").cast("string").alias("ip"),
            timestamp_literal(date(2024, 3, 1 + day_offset)).alias("logged_at"),
        )
        sketches.store_daily_client_sketches(
            requests, str(tmp_path), f"load {load_index}"
        )
    estimates = [
        row[1:]
        for row in collect_sorted(sketches.approx_rolling_clients(spark, str(tmp_path)))
    ]
    exact_counts = [
        (20_000, 20_000, 20_000),
        (20_000, 30_000, 30_000),
        (30_000, 30_000, 40_000),
    ]
    assert estimates == [pytest.approx(row, rel=0.03) for row in exact_counts]


def test_empty_string_ip_counts_as_client(spark, tmp_path):
    requests = make_requests_df(spark, [{"ip": ""}, {"ip": None}, {"logged_at": None}])
    sketches.store_daily_client_sketches(requests, str(tmp_path), "only")
    rolling_counts = sketches.approx_rolling_clients(spark, str(tmp_path))
    assert collect_sorted(rolling_counts) == [(BASE_TIME.date(), 1, 1, 1)]


def test_percentiles_are_observed_values_within_rank_tolerance(spark):
    count, base = 500_000, 2**60
    requests = spark.range(count).select(
        F.lit("web").alias("server_name"),
        F.lit(9).alias("hour"),
        (F.col("id") * 7_919 % count * 3 + base).alias("response_time"),
    )
    [(_, _, hits, *percentiles)] = collect_sorted(
        sketches.approx_latency_percentiles(requests)
    )
    assert hits == count
    for value, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
        rank, remainder = divmod(value - base, 3)
        assert remainder == 0
        assert rank == pytest.approx(quantile * count, abs=0.002 * count)


def test_detects_heavy_hitters_among_many_rare_pairs(spark):
    hits_by_url = {"a third": 100_000, "": 300, "too rare": 149}
    heavy_rows = [
        ("10.0.0.1", url) for url, count in hits_by_url.items() for _ in range(count)
    ]
    rare_df = spark.range(300_000 - len(heavy_rows)).select(
        F.lit("::1"), F.col("id").cast("string")
    )
    requests = make_df(
        spark, "ip string, url string", heavy_rows + [(None, "x")] * 999
    ).union(rare_df)
    assert collect_sorted(sketches.approx_heavy_hitters(requests.repartition(8))) == [
        ("10.0.0.1", "", pytest.approx(300, abs=150)),
        ("10.0.0.1", "a third", pytest.approx(100_000, abs=150)),
    ]

"""Test each analysis's boundary conditions and tie-breaking on small, hand-verifiable inputs."""

from datetime import date

import pytest

from hitmill.analytics import (
    abuse,
    clients,
    latency,
    networks,
    quality,
    reliability,
    services,
    traffic,
    urls,
    visits,
)
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import SCHEMAS
from tests.helpers import (
    at,
    make_df,
    make_log_line,
    make_requests_df,
    collect_sorted,
    make_access_log_df,
)


def test_visit_ends_only_when_gap_exceeds_thirty_minutes(spark):
    timestamps = {
        "b": at(),
        "a": at(),
        "c": at(minutes=30),
        "d": at(hours=1, microseconds=1),
    }
    requests_df = make_requests_df(
        spark, ({"url": url, "logged_at": ts} for url, ts in timestamps.items())
    )
    duplicated_df = requests_df.union(requests_df)
    assert collect_sorted(visits.ip_visits(duplicated_df).drop("ip")) == [
        (1, at(), timestamps["c"], 3, 3, "b", "c"),
        (2, timestamps["d"], timestamps["d"], 1, 1, "d", "d"),
    ]
    assert collect_sorted(visits.compute_url_transitions(duplicated_df)) == [
        ("a", "c", 1, 1.0, 1800.0),
        ("b", "a", 1, 1.0, 0.0),
    ]


def test_rate_window_spans_time_buckets_and_excludes_lower_bound(spark):
    requests_df = make_requests_df(
        spark, ({"logged_at": at(seconds=s)} for s in (570, 570.001, 630, 630))
    )
    rates_df = clients.compute_ip_peak_rate(requests_df.union(requests_df), limit=2)
    assert collect_sorted(rates_df) == [("10.0.0.1", 4, 3, at(seconds=630), 2)]


def test_previous_rank_can_be_outside_top_n(spark):
    ips_by_day = {0: "aaabbcd", 1: "dd", 3: "d"}
    rows = (
        {"ip": ip, "logged_at": at(days=day)}
        for day, ips in ips_by_day.items()
        for ip in ips
    )
    assert collect_sorted(
        clients.top_ips_by_day(make_requests_df(spark, rows), size=1)
    ) == [
        (date(2024, 3, 10), 1, "a", 3, None),
        (date(2024, 3, 11), 1, "d", 2, 4),
        (date(2024, 3, 13), 1, "d", 1, None),
    ]


def test_peak_window_wraps_past_midnight(spark):
    times = ["12:00:00", "12:00:00", "23:59:30", "00:00:10", "00:00:29", "00:01:10"]
    requests_df = parse_logs(
        make_access_log_df(spark, (make_log_line(time=time) for time in times))
    )
    assert collect_sorted(urls.compute_url_peak_second(requests_df)) == [
        ("a/b", "12:00:00", 2, "23:59:30", 3)
    ]


def test_percentiles_are_not_interpolated(spark):
    response_times = [-70_000, *range(1, 8), 70_000, 2**40]
    requests_df = make_requests_df(
        spark, ({"response_time": time} for time in response_times)
    )
    expected = ("a", 10, -70_000, 4, 70_000, 2**40, 2**40)
    assert collect_sorted(latency.latency_percentiles(requests_df)) == [expected]


def test_request_at_exactly_five_times_mean_is_not_slow(spark, each_join_strategy):
    response_times = (
        [("tie", 7)] + [("tie", 0)] * 4 + [("slow", 12)] + [("slow", 0)] * 5
    )
    requests_df = make_requests_df(
        spark, ({"url": url, "response_time": time} for url, time in response_times)
    )
    duplicated_df = requests_df.union(requests_df.filter("response_time > 0"))
    assert collect_sorted(latency.find_slow_requests(duplicated_df)) == [
        (5, "slow", 0, 12, 2.0)
    ]


def test_back_to_back_requests_do_not_overlap(spark):
    intervals = [(0, 1_000), (1, 1_000), (10, 1_200_000), (900, 500), (900, 0)]
    rows = (
        {"logged_at": at(seconds=start), "response_time": duration}
        for start, duration in intervals
    )
    peaks_df = reliability.peak_concurrency(make_requests_df(spark, rows))
    assert collect_sorted(peaks_df) == [("app", 2, at(seconds=900), 1202.0)]


def test_broken_urls_count_only_404s_after_last_success(spark, each_join_strategy):
    responses = [
        ("404", 0),
        ("200", 1),
        ("404", 1),
        ("404", 2),
        ("500", 3),
        ("404", 4),
        ("404", 5),
    ]
    rows = [
        {"status": status, "logged_at": at(hours=hour)} for status, hour in responses
    ]
    always_404_rows = [{"url": "b", "status": "404"}] * 3
    broken_urls_df = reliability.find_broken_urls(
        make_requests_df(spark, rows + always_404_rows)
    )
    assert collect_sorted(broken_urls_df) == [("a", at(hours=1), at(hours=2), 3, 1)]


def test_error_episode_spans_midnight_but_not_empty_time_bucket(spark):
    counts_by_bucket = {-5: (2, 8), 0: (2, 0), 10: (2, 0), 15: (2, 9), 20: (1, 0)}
    rows = (
        {"logged_at": at(minutes=minute), "status": status}
        for minute, (errors, successes) in counts_by_bucket.items()
        for status in ["503"] * errors + ["200"] * successes
    )
    assert collect_sorted(
        reliability.find_error_episodes(make_requests_df(spark, rows))
    ) == [
        (at(minutes=-5), at(minutes=5), 12, 4),
        (at(minutes=10), at(minutes=15), 2, 2),
    ]


def test_server_gap_counts_other_servers_requests_with_exclusive_bounds(spark):
    hours = {"quiet": (0, 1, 3), "busy": (1, 1.5, 2, 2, 3)}
    rows = (
        {"server_name": s, "logged_at": at(hours=h)} for s in hours for h in hours[s]
    )
    requests_df = make_requests_df(spark, rows)
    gaps_df = reliability.server_silences(requests_df.union(requests_df))
    assert collect_sorted(gaps_df) == [("quiet", at(hours=1), at(hours=3), 3)]


@pytest.mark.parametrize(("days", "flagged"), [(10, []), (11, ["spike"])])
def test_exactly_three_standard_deviations_is_not_anomalous(spark, days, flagged):
    baseline_rows = [{"logged_at": at(days=day)} for day in range(days)] * 5
    anomalies_df = traffic.detect_traffic_anomalies(
        make_requests_df(spark, baseline_rows + [{"url": "spike"}] * 7)
    )
    assert [row.url for row in anomalies_df.collect()] == flagged


def test_client_ip_matches_most_specific_cidr_block(spark, each_join_strategy):
    cidr_blocks = [
        (1, "0.0.0.0/0", "all"),
        (2, "10.0.0.77/24", "old"),
        (3, "10.0.0.0/24", None),
    ]
    requests_df = make_requests_df(
        spark, ({"ip": ip} for ip in ("10.0.0.1", "010.0.0.1", "10.0.1.1", "::1"))
    )
    traffic_df = networks.aggregate_network_traffic(
        requests_df, make_df(spark, SCHEMAS["networks"], cidr_blocks)
    )
    assert collect_sorted(traffic_df) == [
        (None, None, None, 1, 1),
        (1, "0.0.0.0/0", "all", 1, 1),
        (3, "10.0.0.0/24", None, 2, 2),
    ]


@pytest.mark.parametrize("max_inline_prefixes", [0, services.MAX_INLINE_PREFIXES])
def test_routing_uses_longest_prefix_in_effect_at_request_time(
    spark, each_join_strategy, max_inline_prefixes
):
    routes = [
        (4, "a", "short", 1, at(hours=1)),
        (1, "a/", "tied", 2, at(hours=2)),
        (2, "a/", "long", None, at(hours=2)),
        (5, "a", "later", 4, at(hours=3)),
        (3, "a_", "literal", 5, at()),
    ]
    rows = [{"url": "a/b", "logged_at": at(hours=hour)} for hour in range(4)]
    rows += [{"url": url, "logged_at": at(hours=3)} for url in ("a", "A/b")]
    routed_df = services.route_requests(
        make_requests_df(spark, rows),
        make_df(spark, SCHEMAS["routes"], routes),
        max_inline_prefixes,
    )
    service_names = [
        name
        for _, name in collect_sorted(routed_df.select("request_id", "service_name"))
    ]
    assert service_names == [None, "short", "long", "long", "later", None]


def test_scanner_groups_are_connected_only_through_suspect_ips(
    spark, each_join_strategy
):
    not_found_urls = {"d": "12", "b": "23", "c": "3", "person": "34", "e": "4"}
    rows = [
        {"ip": ip, "url": url, "status": "404"}
        for ip in not_found_urls
        for url in not_found_urls[ip]
    ]
    rows += [{"ip": "person"}] * 3 + [{"ip": "c"}]
    assert collect_sorted(abuse.find_scanner_groups(make_requests_df(spark, rows))) == [
        ("b", "b", 3, 2),
        ("c", "b", 3, 1),
        ("d", "b", 3, 2),
        ("e", "e", 1, 1),
    ]


def test_audit_reports_mismatches_between_loose_and_strict_parsing(spark):
    line = make_log_line(ip="172.16.10.213", url="/item/404", tail="200 512 007")
    assert collect_sorted(
        quality.audit_loose_patterns(make_access_log_df(spark, [line]))
    ) == [
        ("ip", "different", 1),
        ("latency", "same", 1),
        ("status", "different", 1),
        ("url", "different", 1),
    ]


def test_audit_avoids_catastrophic_backtracking_on_long_truncated_line(spark):
    # On this synthetic line, naive regex backtracking would try billions of ways to match three slashes.
    line = '10.0.0.1 [05/Jan/2024:09:15:42 +0800] "GET ' + "/a" * 4_000
    assert ("url", "strict_only", 1) in collect_sorted(
        quality.audit_loose_patterns(make_access_log_df(spark, [line]))
    )


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark):
    lines = [make_log_line()] * 1_000 + [make_log_line(tail="404")] * 7 + [None, "junk"]
    lines_df = make_access_log_df(spark, lines)
    sample = collect_sorted(quality.sample_lines_by_status(lines_df))
    assert [row[1:] for row in sample] == (
        [("200", lines[0], 10.0)] * 100 + [("404", lines[1_000], 1.0)] * 7
    )
    assert 35 <= sum(line_id < 500 for line_id, *_ in sample) <= 65
    repartitioned_df = lines_df.union(lines_df.limit(300)).repartition(5)
    assert collect_sorted(quality.sample_lines_by_status(repartitioned_df)) == sample
    assert collect_sorted(quality.sample_lines_by_status(lines_df, seed=1)) != sample


def test_funnel_steps_must_occur_in_order_within_one_visit(spark):
    clickstreams = {
        "1": {0: "b", 1: "a", 2: "x", 3: "b", 5: "a"},
        "2": {0: "a", 31: "b", 32: "a"},
    }
    rows = [
        {"ip": ip, "url": url, "logged_at": at(minutes=minute)}
        for ip, clickstream in clickstreams.items()
        for minute, url in clickstream.items()
    ]
    requests_df = make_requests_df(spark, rows)
    assert collect_sorted(
        visits.compute_visit_funnel(requests_df.union(requests_df), "abaac")
    ) == [
        (1, "a", 3, 2, 1.0, 0.0),
        (2, "b", 1, 1, 1 / 3, 120.0),
        (3, "a", 1, 1, 1.0, 240.0),
        (4, "a", 0, 0, 0.0, None),
        (5, "c", 0, 0, None, None),
    ]

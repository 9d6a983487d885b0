"""Tests for the metrics and exact text output of the four reports."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hitmill.reports import metrics, rendering
from hitmill.reports.folders import write_report
from hitmill.reports.jobs import run_reports
from hitmill.sources.parsing import parse_logs
from tests.helpers import (
    SMALL_LOG,
    make_df,
    make_log_line,
    read_report_texts,
    collect_sorted,
    make_access_log_df,
    write_log,
)


def hours(default: str, values_by_hour: dict[int, str]) -> str:
    return "".join(
        f"{h}:00-{h + 1}:00\t{values_by_hour.get(h, default)}\n" for h in range(24)
    )


ZERO_STATUS_COUNTS = "200:0 400:0 404:0"
STATUS_COUNTS_BY_HOUR = {
    0: "200:0 400:1 404:0 ",
    9: "200:2 400:0 404:1 ",
    10: "200:1 400:0 404:0 ",
    23: "200:0 400:0 404:0 ",
}
EXPECTED = {
    "status": {
        "1.txt": "200:3\t\n400:1\t\n404:1\t\n"
        + hours(ZERO_STATUS_COUNTS, STATUS_COUNTS_BY_HOUR)
    },
    "ip": {
        "172.16.10.21.txt": "172.16.10.21:3\t\n" + hours("\t0", {0: "\t1", 9: "\t2"}),
        "172.16.10.22.txt": "172.16.10.22:2\t\n" + hours("\t0", {9: "\t1", 10: "\t1"}),
        "172.16.10.23.txt": "172.16.10.23:1\t\n" + hours("\t0", {23: "\t1"}),
    },
    "url": {
        "shop-cart-add.txt": "shop/cart/add:2\t\n00:00:00\t1\n23:59:59\t1\n",
        "shop-item-view.txt": "shop/item/view:4\t\n09:15:42\t3\n10:00:00\t1\n",
    },
    "latency": {
        "shop-cart-add.txt": "shop/cart/add:6.5\t\n"
        + hours("0.0", {0: "5.0", 23: "8.0"}),
        "shop-item-view.txt": "shop/item/view:40.0\t\n"
        + hours("0.0", {9: "20.0", 10: "100.0"}),
    },
}


def written(spark, tmp_path, lines):
    log_path = write_log(tmp_path / "log", lines)
    assert all(
        run_reports(
            spark, log_path, *(str(tmp_path / name) for name in EXPECTED)
        ).values()
    )
    return {name: read_report_texts(tmp_path / name) for name in EXPECTED}


def test_small_log_produces_expected_files(spark, tmp_path):
    assert written(spark, tmp_path, SMALL_LOG) == EXPECTED


def test_empty_log_still_produces_status_report(spark, tmp_path):
    status = {"1.txt": "200:0\t\n400:0\t\n404:0\t\n" + hours(ZERO_STATUS_COUNTS, {})}
    assert written(spark, tmp_path, []) == {
        "status": status,
        "ip": {},
        "url": {},
        "latency": {},
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_rendering_parsed_requests_produces_expected_files(spark, tmp_path, name):
    report = getattr(rendering, f"{name}_report")(
        parse_logs(make_access_log_df(spark, SMALL_LOG))
    )
    write_report(report, str(tmp_path / name))
    assert read_report_texts(tmp_path / name) == EXPECTED[name]


def test_large_mean_uses_scientific_notation(spark):
    report = rendering.latency_report(
        parse_logs(make_access_log_df(spark, [make_log_line(tail="200 1 10000000")]))
    )
    assert report.filter("line_no = 0").first().line == "a/b:1.0E7\t"


def test_reported_status_codes_are_configurable(spark):
    requests = parse_logs(make_access_log_df(spark, SMALL_LOG))
    lines = [
        line
        for *_, line in collect_sorted(
            rendering.status_report(requests, ["500", "201"])
        )
    ]
    assert lines[:2] + lines[-1:] == ["500:1\t", "201:0\t", "23:00-24:00\t500:1 201:0 "]
    assert collect_sorted(metrics.status_hourly(requests, ["500"]))[-1] == (
        23,
        "23:00-24:00",
        1,
    )
    assert ("201", 0, True, 0.0) in collect_sorted(
        metrics.status_summary(requests, ["201"])
    )


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**40)), min_size=1),
    st.integers(1, 8),
)
def test_mean_weights_requests_equally_regardless_of_partitioning(
    spark, timings, num_partitions
):
    rows = [("a", hour, response_time) for hour, response_time in timings]
    requests = make_df(spark, "url string, hour int, response_time bigint", rows)
    hourly_rows = metrics.url_latency_hourly(
        requests.repartition(num_partitions)
    ).collect()
    assert sorted(row.hour for row in hourly_rows) == list(range(24))
    assert sum(row.hits for row in hourly_rows) == len(rows)
    assert {row.overall_avg_time for row in hourly_rows} == {
        sum(t for _, t in timings) / len(rows)
    }

"""Tests for parsing raw log lines into typed columns. The malformed lines are synthetic."""

from datetime import date

import pytest

from hitmill.sources.parsing import (
    COMMON_LAYOUT,
    FIELDS,
    KEY_VALUE_LAYOUT,
    extract_ip,
    extract_latency,
    extract_status,
    extract_url,
    key_value_pattern,
    parse_logs,
)
from tests.helpers import make_log_line, collect_sorted, make_access_log_df

DEFAULT_FIELDS = {
    "ip": "10.0.0.1",
    "log_date": date(2024, 1, 5),
    "time_of_day": "09:15:42",
    "hour": 9,
    "utc_offset": "+0800",
    "url": "a/b",
    "status": "200",
    "response_time": 30,
}
NULL_FIELDS = dict.fromkeys(FIELDS)

COMMON_CASES = {
    "plain": (make_log_line(), {}),
    "dashes and repeated method": (
        make_log_line(ip="10.0.0.1 - -", tail="GET 200 512 30"),
        {},
    ),
    "three-digit octet": (make_log_line(ip="172.16.10.213"), {"ip": "172.16.10.213"}),
    "IPv6": (make_log_line(ip="2001:DB8::17"), {"ip": "2001:DB8::17"}),
    "host name": (make_log_line(ip="host.example"), {"ip": None}),
    "digits of another script": (make_log_line(ip="١٠.0.0.1"), {"ip": None}),
    "URL that ends like a code": (make_log_line(url="/item/404"), {"url": "item/404"}),
    "one-piece URL": (make_log_line(url="/health"), {"url": "health"}),
    "root URL": (make_log_line(url="/"), {"url": ""}),
    "doubled slash": (make_log_line(url="//a"), {"url": "/a"}),
    "query and fragment": (make_log_line(url="/A?q=%20#top"), {"url": "A?q=%20#top"}),
    "absolute URL": (make_log_line(url="http://host/x/y"), {"url": "x/y"}),
    "unlisted code": (make_log_line(tail="500 512 30"), {"status": "500"}),
    "no byte count": (make_log_line(tail="200 - 30"), {}),
    "no response time": (make_log_line(tail="200 512"), {"response_time": None}),
    "code ends the line": (make_log_line(tail="200"), {"response_time": None}),
    "separator after the code": (
        make_log_line(tail="200\N{LINE SEPARATOR}"),
        {"status": None, "response_time": None},
    ),
    "fractional time": (make_log_line(tail="200 512 12.7"), {"response_time": 12}),
    "time above 32 bits": (
        make_log_line(tail=f"200 512 {2**32}"),
        {"response_time": 2**32},
    ),
    "time above 64 bits": (
        make_log_line(tail=f"200 512 {2**63}"),
        {"response_time": None},
    ),
    "referrer and agent": (
        make_log_line(tail='200 512 30 "-" "Agent/1.0 404 1 2"'),
        {},
    ),
    "impossible hour": (
        make_log_line(time="25:15:42"),
        {"time_of_day": None, "hour": None},
    ),
    "leap day": (make_log_line(day="29/Feb/2024"), {"log_date": date(2024, 2, 29)}),
    "impossible date": (make_log_line(day="30/Feb/2024"), {"log_date": None}),
    "month in capitals": (make_log_line(day="05/JAN/2024"), {"log_date": None}),
    "year zero": (make_log_line(day="05/Jan/0000"), {"log_date": None}),
    "impossible offset": (make_log_line(offset="+1500"), {"utc_offset": None}),
    "no request": (
        '10.0.0.1 [05/Jan/2024:09:15:42 +0800] "-" 400 0 0',
        {"url": None, "status": "400", "response_time": 0},
    ),
    "junk": ("not a log line", NULL_FIELDS),
    "empty": ("", NULL_FIELDS),
    "null": (None, NULL_FIELDS),
}


@pytest.fixture(scope="module")
def parsed_cases(spark):
    lines_df = make_access_log_df(spark, (line for line, _ in COMMON_CASES.values()))
    rows = parse_logs(lines_df).orderBy("line_id").select(*FIELDS).collect()
    return dict(zip(COMMON_CASES, rows))


@pytest.mark.parametrize("case", COMMON_CASES)
def test_only_malformed_fields_are_null(parsed_cases, case):
    assert parsed_cases[case].asDict() == DEFAULT_FIELDS | COMMON_CASES[case][1]


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            "time=1T09:15:42 took=3 code=200 path=/ client=x=y",
            ("x=y", "09:15:42", "", "200", 3),
        ),
        ("time=1T24:00:00 client= path=a code=2000 took=1.5", (None,) * 5),
        ("time=1TT09:15:42 code=x code=200 xclient=a Path=/b", (None,) * 5),
        (
            "time=1T09:15:42Z retry_code=500 code=404 code=200",
            (None, None, None, "404", None),
        ),
    ],
)
def test_key_value_layout_uses_first_exact_key_match(spark, line, expected):
    fields = ["ip", "time_of_day", "url", "status", "response_time"]
    parsed_df = parse_logs(make_access_log_df(spark, [line]), fields, KEY_VALUE_LAYOUT)
    assert collect_sorted(parsed_df.select(*fields)) == [expected]


def test_single_field_pattern_can_be_overridden(spark):
    layout = {**COMMON_LAYOUT, "ip": key_value_pattern("x.forwarded", "([^ ]+)")}
    lines_df = make_access_log_df(
        spark, [make_log_line(tail="200 1 2 x-forwarded=no x.forwarded=10.9.9.9")]
    )
    assert collect_sorted(extract_ip(lines_df, layout)) == [("10.9.9.9", 9)]


def test_field_without_pattern_is_null(spark):
    parsed_df = parse_logs(
        make_access_log_df(spark, [make_log_line()]), ["log_date"], KEY_VALUE_LAYOUT
    )
    assert parsed_df.first().log_date is None


def test_unknown_field_raises(spark):
    with pytest.raises(ValueError, match="agent"):
        parse_logs(make_access_log_df(spark, []), ["agent"])


def test_each_report_filters_lines_independently(spark):
    lines_df = make_access_log_df(spark, [make_log_line(ip="-", url="/", tail="200")])
    assert collect_sorted(extract_status(lines_df)) == [(9, "200")]
    assert collect_sorted(extract_url(lines_df)) == [("", "09:15:42")]
    assert (
        collect_sorted(extract_ip(lines_df))
        == collect_sorted(extract_latency(lines_df))
        == []
    )

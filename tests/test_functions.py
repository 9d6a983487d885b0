"""Test column expressions against plain Python implementations and hand-picked cases."""

import re
from datetime import datetime, timedelta

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmill.functions import addresses, clock, labels, numbers, status, urls
from tests.helpers import at, make_df


def apply_column_function(spark, function, data_type, values):
    df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    return [
        row[0] for row in df.orderBy("n").select(function(F.col("value"))).collect()
    ]


def assert_maps(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, data_type, cases)))
        == cases
    )


@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=20))
@example([at(hours=2.5), datetime(1969, 12, 31, 23, 59, 59, 999_999)])
def test_timestamp_functions_ignore_session_time_zone(spark, timestamps):
    def apply_timestamp_functions(timestamp_col):
        return F.struct(
            clock.from_epoch_micros(clock.to_epoch_micros(timestamp_col)),
            clock.time_of_day(timestamp_col),
            clock.floor_timestamp(timestamp_col, timedelta(hours=1)),
            clock.week_start(timestamp_col),
        )

    assert apply_column_function(
        spark, apply_timestamp_functions, "timestamp_ntz", timestamps
    ) == [
        (
            timestamp,
            f"{timestamp:%H:%M:%S}",
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.date() - timedelta(days=timestamp.weekday()),
        )
        for timestamp in timestamps
    ]


def test_utc_conversion_subtracts_offset_hours_and_minutes(spark):
    def to_utc(offset):
        return clock.to_utc_timestamp_ntz(F.lit(at().date()), F.lit("02:00:00"), offset)

    cases = {
        "+0530": at(hours=-3.5),
        "-0030": at(hours=2.5),
        "+0000": at(hours=2),
        None: None,
    }
    assert_maps(spark, to_utc, "string", cases)


def test_hour_labels(spark):
    assert_maps(
        spark, labels.hour_label, "int", {0: "0:00-1:00", 23: "23:00-24:00", None: None}
    )


@given(st.lists(st.text(), min_size=20))
@example(
    ["", "../x", "a/b?q=1", "2001:db8::17", "::1", "/a", "\N{SHOPPING TROLLEY}" * 300]
)
def test_report_file_names_are_sanitized(spark, keys):
    stems = (
        re.sub("[^A-Za-z0-9._-]", "_", key.replace("/", "-"))[:200] for key in keys
    )
    expected = [
        ("k" if stem[:1] in ("", ".", "_") else "") + stem + ".txt" for stem in stems
    ]
    assert (
        apply_column_function(spark, labels.report_file_name, "string", keys)
        == expected
    )


def test_url_templates(spark):
    cases = {
        "": "",
        "1/2/v3/4x/": "{id}/{id}/v3/4x/",
        "a/7?z=1&b&z=2&=x&&B=c=d#e?f=1": "a/{id}?B&b&z",
        "a#b?c": "a",
        "a?": "a",
        "a?next=/1?x=2": "a?next",
        None: None,
    }
    assert_maps(spark, urls.url_template, "string", cases)


def test_path_segments(spark):
    cases = {"": [], "/a//b/?c/d": ["a", "b"], "a#b/c": ["a"]}
    assert_maps(spark, urls.path_pieces, "string", cases)


def test_ipv4_to_integer(spark):
    cases = {"0.0.0.0": 0, "010.0.1.2": 0x0A000102, "255.255.255.255": 2**32 - 1}
    malformed = (
        "1.2.3",
        "1.2.3.256",
        "1.2.3.4 ",
        "1.2.3.4\n",
        "1.2.3.-4",
        "::1",
        "",
        None,
    )
    assert_maps(
        spark, addresses.ipv4_number, "string", cases | dict.fromkeys(malformed)
    )


def test_cidr_prefix_lengths(spark):
    cases = {"1.2.3.4/0": 0, "1.2.3.4/08": 8, "1.2.3.4/32": 32}
    malformed = ("1.2.3.4/33", "1.2.3.4/008", "1.2.3.4", "1.2.3.4/8/8")
    assert_maps(spark, addresses.cidr_bits, "string", cases | dict.fromkeys(malformed))


def test_status_classes(spark):
    fallback_cases = dict.fromkeys(("600", "000", "200 ", "200\n", "", None), "other")
    assert_maps(
        spark,
        status.status_class,
        "string",
        {"101": "1xx", "599": "5xx"} | fallback_cases,
    )


def test_power_of_two_floor_avoids_logarithm_rounding_errors(spark):
    cases = {0: 0, 1: 1, 3: 2, 4: 4, 2**60 - 1: 2**59, 2**63 - 1: 2**62}
    assert_maps(spark, numbers.power_of_two_floor, "bigint", cases)

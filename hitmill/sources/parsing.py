"""Parse raw log lines into typed request fields.

A layout maps each field to a regular expression whose first group captures its value. Fields are
extracted independently, so a malformed field becomes null without affecting the others.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.sources.tables import read_access_log

Layout = Mapping[str, str]

FIELDS = (
    "ip",
    "log_date",
    "time_of_day",
    "hour",
    "utc_offset",
    "url",
    "status",
    "response_time",
)

# Fields required for a line to be included in each report; the first is the primary dimension.
REPORT_FIELDS = {
    "status": ("status", "hour"),
    "ip": ("ip", "hour"),
    "url": ("url", "time_of_day"),
    "latency": ("url", "hour", "response_time"),
}

# Common Log Format with a trailing response time. The "url" group captures the leading slash
# to distinguish the root path from a failed match.
COMMON_LAYOUT: Layout = {
    "ip": r"^(\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]*:[0-9A-Fa-f:.]+) ",
    "log_date": r"^[^\[]*\[(\d{2}/\w{3}/\d{4}):",
    "time_of_day": r"^[^\[]*\[\d{2}/\w{3}/\d{4}:((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)",
    "utc_offset": r"^[^\[]*\[[^ \]]* ([+-](?:0\d|1[0-4])[0-5]\d)\]",
    "url": r'^[^"]*"[A-Z]+ (?:https?://[^/ "]+)?(/[^ "]*)',
    "status": r'^[^"]*"[^"]*" (?:[A-Z]+ )?(\d{3})(?: |\z)',
    "response_time": r'^[^"]*"[^"]*" (?:[A-Z]+ )?\d{3} (?:\d+|-) (\d+)',
}

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def key_value_pattern(name: str, value_pattern: str) -> str:
    """Build a regex that extracts a field from space-separated ``name=value`` pairs in any order.

    Only the first pair with key ``name`` is tried; ``value_pattern`` must match its entire value.
    """
    return rf"(?s)^(?>.*?(?<![^ ]){re.escape(name)}=)(?:{value_pattern})(?: |\z)"


# Lines like: time=2024-03-01T09:15:42 client=10.1.2.3 path=/a/b code=200 took=30
KEY_VALUE_LAYOUT: Layout = {
    "ip": key_value_pattern("client", r"([^ ]+)"),
    "time_of_day": key_value_pattern(
        "time", r"[^ T]*T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"
    ),
    "url": key_value_pattern("path", r"(/[^ ]*)"),
    "status": key_value_pattern("code", r"(\d{3})"),
    "response_time": key_value_pattern("took", r"(\d+)"),
}


def parse_logs(
    lines: DataFrame, fields: Sequence[str] = FIELDS, layout: Layout = COMMON_LAYOUT
) -> DataFrame:
    """Parse ``fields`` from the ``line`` column and add them to a batch or streaming DataFrame.

    Each field costs one regex match per line, so request only those needed. Fields missing from
    ``layout`` are null; ``{**COMMON_LAYOUT, "ip": ...}`` overrides a single pattern. Dates and
    times stay in server time as logged, and the leading slash is stripped from ``url``.
    """
    if unknown_fields := (set(fields) | set(layout)) - set(FIELDS):
        raise ValueError(f"unknown request fields: {sorted(unknown_fields)}")
    layout_keys = {
        field: "time_of_day" if field == "hour" else field for field in fields
    }
    captures = {
        f"_{key}_text": _extract_group(layout.get(key)) for key in layout_keys.values()
    }
    typed_cols = [
        _cast_field(field, F.col(f"_{key}_text")).alias(field)
        for field, key in layout_keys.items()
    ]
    passthrough_cols = [column for column in lines.columns if column not in fields]
    # The single-row generator blocks predicate pushdown. With a plain projection, Spark would push
    # down later filters on a parsed field and evaluate its regex twice.
    return lines.withColumns(captures).select(
        *passthrough_cols, F.inline(F.array(F.struct(*typed_cols)))
    )


def drop_unparsed(requests: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``fields``. The root URL is an empty string, not null."""
    return requests.filter(all_not_null(*fields))


def extract_fields(
    lines: DataFrame, fields: Sequence[str], layout: Layout = COMMON_LAYOUT
) -> DataFrame:
    """Parse and select ``fields``, dropping lines where any of them is null."""
    return drop_unparsed(parse_logs(lines, fields, layout), fields).select(*fields)


def extract_status(lines: DataFrame, layout: Layout = COMMON_LAYOUT) -> DataFrame:
    """Extract the hour and status code from lines valid for the status report."""
    return extract_fields(lines, REPORT_FIELDS["status"], layout).select(
        "hour", "status"
    )


def extract_ip(lines: DataFrame, layout: Layout = COMMON_LAYOUT) -> DataFrame:
    """Extract the IP address and hour from lines valid for the client report."""
    return extract_fields(lines, REPORT_FIELDS["ip"], layout)


def extract_url(lines: DataFrame, layout: Layout = COMMON_LAYOUT) -> DataFrame:
    """Extract the URL and time of day from lines valid for the URL report."""
    return extract_fields(lines, REPORT_FIELDS["url"], layout)


def extract_latency(lines: DataFrame, layout: Layout = COMMON_LAYOUT) -> DataFrame:
    """Extract the URL, hour and response time from lines valid for the latency report."""
    return extract_fields(lines, REPORT_FIELDS["latency"], layout)


def accepted_by(report: str) -> Column:
    """Return a predicate that is true when every field required by ``report`` is non-null."""
    return all_not_null(*REPORT_FIELDS[report])


def get_required_fields(reports: Sequence[str]) -> list[str]:
    """Return the fields required by any of ``reports``."""
    required_fields = {field for report in reports for field in REPORT_FIELDS[report]}
    return [field for field in FIELDS if field in required_fields]


def _extract_group(pattern: str | None) -> Column:
    if pattern is None:
        return F.lit(None).cast("string")
    return F.nullif(F.regexp_extract("line", pattern, 1), F.lit(""))


def _cast_field(field: str, text: Column) -> Column:
    match field:
        case "hour":
            return F.substring(text, 1, 2).try_cast("int")
        case "log_date":
            return _parse_date(text)
        case "url":
            return F.when(text.startswith("/"), F.substr(text, F.lit(2))).otherwise(
                text
            )
        case "response_time":
            return text.try_cast("long")
        case _:
            return text


def _parse_date(text: Column) -> Column:
    """Parse a ``dd/Mon/yyyy`` date. Unlike ``to_date``, returns null for ``JAN`` and year 0."""
    day, month_name, year = (
        F.substring(text, *span) for span in ((1, 2), (4, 3), (8, 4))
    )
    month = F.find_in_set(month_name, F.lit(",".join(_MONTHS))).cast("string")
    return F.when(year != "0000", F.concat_ws("-", year, month, day).try_cast("date"))


def query_parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every access log line into typed fields."""
    return parse_logs(read_access_log(spark, data_dir)).select("line_id", *FIELDS)


def query_parse_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access log lines in ``name=value`` format into typed fields."""
    fields = get_required_fields(list(REPORT_FIELDS))
    key_value_lines = read_access_log(spark, data_dir).filter(
        F.col("line").startswith("time=")
    )
    return parse_logs(key_value_lines, fields, KEY_VALUE_LAYOUT).select(
        "line_id", *fields
    )


def query_drop_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access log, keeping only lines valid for all four reports."""
    fields = get_required_fields(list(REPORT_FIELDS))
    requests = parse_logs(read_access_log(spark, data_dir), fields)
    return drop_unparsed(requests, fields).select("line_id", *fields)


def query_extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour and status code from the access log."""
    return extract_status(read_access_log(spark, data_dir))


def query_extract_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the client IP address and hour from the access log."""
    return extract_ip(read_access_log(spark, data_dir))


def query_extract_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and time of day from the access log."""
    return extract_url(read_access_log(spark, data_dir))


def query_extract_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL, hour and response time from the access log."""
    return extract_latency(read_access_log(spark, data_dir))

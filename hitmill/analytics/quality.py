"""Data quality checks that show which log lines the reports drop and why."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio
from hitmill.operators.joins import broadcast_if_small
from hitmill.operators.ordered import top_n_per_group
from hitmill.sources.parsing import (
    REPORT_FIELDS,
    accepted_by,
    get_required_fields,
    parse_logs,
)
from hitmill.sources.tables import read_access_log

# Unanchored regexes from the legacy reports, each paired with the fields its groups capture.
LOOSE_PATTERNS = {
    "status": (r'\d{4}:(\d{2}).*?".*?(\d+) ', ("hour", "status")),
    "ip": (r"(\d{3}\.\d{2}\.\d{2}\.\d{2}).*?:(\d{2})", ("ip", "hour")),
    "url": (r":(\d{2}:\d{2}:\d{2}).*?/(.*?/.*?/.*?) ", ("time_of_day", "url")),
    "latency": (
        r":(\d{2}).*?/(.*?) .*?\d{3} \d+ (\d+)",
        ("hour", "url", "response_time"),
    ),
}

_NUMERIC_FIELDS = ("hour", "response_time")


def count_unparsed_lines(lines: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``dropped`` lines per server and report, with the first dropped ID."""
    report_counts = (
        F.struct(
            F.lit(report).alias("report"),
            F.count_if(accepted_by(report)).alias("accepted"),
            F.count_if(~accepted_by(report)).alias("dropped"),
            F.min(F.when(~accepted_by(report), F.col("line_id"))).alias(
                "first_dropped_id"
            ),
        )
        for report in REPORT_FIELDS
    )
    return (
        parse_logs(lines, get_required_fields(list(REPORT_FIELDS)))
        .groupBy("server_name")
        .agg(F.array(*report_counts).alias("tallies"))
        .select("server_name", F.inline("tallies"))
    )


def audit_loose_patterns(lines: DataFrame) -> DataFrame:
    """Compare each report's loose regex with the strict parser and count lines by outcome.

    ``verdict`` is ``same`` or ``different`` when both accept a line, and otherwise
    ``loose_only``, ``strict_only`` or ``neither``.
    """
    loose_cols = {
        f"loose_{report}": _extract_loose_groups(pattern, len(fields))
        for report, (pattern, fields) in LOOSE_PATTERNS.items()
    }
    verdicts = (
        F.struct(F.lit(report), _classify_loose_match(report, F.col(f"loose_{report}")))
        for report in LOOSE_PATTERNS
    )
    return (
        parse_logs(lines, get_required_fields(list(LOOSE_PATTERNS)))
        .withColumns(loose_cols)
        .select(F.inline(F.array(*verdicts)).alias("report", "verdict"))
        .groupBy("report", "verdict")
        .agg(F.count("*").alias("line_count"))
    )


def sample_lines_by_status(
    lines: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of ``size`` lines per status code, with a sampling ``weight``.

    Sampling uses a hash of ``line_id`` and ``seed``, so it is deterministic regardless of input
    order. Only IDs are sampled; the text is then joined back for the selected lines.
    """
    sampled_lines = lines.join(
        broadcast_if_small(sample_line_ids(lines, size, seed)), "line_id"
    )
    return sampled_lines.select("line_id", "status", "line", "weight").distinct()


def sample_line_ids(lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the sampled ``line_id``, ``status`` and ``weight`` for ``sample_lines_by_status``."""
    if size < 1:
        raise ValueError("size must be at least 1")
    valid_df = parse_logs(lines, ["status"]).filter(all_not_null("line_id", "status"))
    line_ids = valid_df.select("status", "line_id").distinct()
    status_counts = line_ids.groupBy("status").agg(F.count("*").alias("population"))
    weight = ratio(F.col("population"), F.least("population", F.lit(size)))
    return (
        top_n_per_group(
            line_ids, ["status"], [F.xxhash64(F.lit(seed), "line_id"), "line_id"], size
        )
        .join(status_counts, "status")
        .select("line_id", "status", weight.alias("weight"))
    )


def _extract_loose_groups(pattern: str, num_groups: int) -> Column:
    """Return the first match's capture groups joined by spaces, or ``line`` if there is no match.

    A lazy wildcard followed by a single delimiter always stops at its first occurrence, since a
    later one leaves less input for the rest of the pattern. Rewriting it as a possessive negated
    character class avoids heavy backtracking on long, truncated lines.
    """
    possessive_pattern = re.sub(r'\.\*\?(?=\)?([/" ]))', r"[^\1]*+", pattern)
    replacement = " ".join(f"${group_index + 1}" for group_index in range(num_groups))
    return F.regexp_replace("line", f"(?s)^.*?{possessive_pattern}.*", replacement)


def _classify_loose_match(report: str, loose_groups: Column) -> Column:
    _, fields = LOOSE_PATTERNS[report]
    fields_match = F.lit(True)
    for group_index, field in enumerate(fields):
        captured = F.get(F.split(loose_groups, " ", len(fields)), group_index)
        fields_match &= F.col(field) == (
            captured.try_cast("long") if field in _NUMERIC_FIELDS else captured
        )
    is_strict_match = accepted_by(report)
    matched_verdict = (
        F.when(~is_strict_match, "loose_only")
        .when(fields_match, "same")
        .otherwise("different")
    )
    unmatched_verdict = F.when(is_strict_match, "strict_only").otherwise("neither")
    return F.when(loose_groups != F.col("line"), matched_verdict).otherwise(
        unmatched_verdict
    )


def query_unparsed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted and dropped line counts per server and report from the raw access log."""
    return count_unparsed_lines(read_access_log(spark, data_dir))


def query_loose_pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy loose regexes with the strict parser on the raw access log."""
    return audit_loose_patterns(read_access_log(spark, data_dir))


def query_sample_lines_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of 100 raw access log lines per status code."""
    return sample_lines_by_status(read_access_log(spark, data_dir))

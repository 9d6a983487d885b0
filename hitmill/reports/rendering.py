"""Render the four text reports as rows of ``file``, ``key``, ``line_no`` and ``line``.

A block holds the lines for one key, numbered from 0. Example blocks, with ``→`` marking a tab::

    status                        client          URL          latency
    200:3→                        10.0.0.1:3→     a/b:4→       a/b:40.0→
    400:1→                        0:00-1:00→→1    09:15:42→3   0:00-1:00→0.0
    404:1→                        1:00-2:00→→0    10:00:00→1   1:00-2:00→6.5
    0:00-1:00→200:0 400:1 404:0   ...                          ...
    ...
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import HOURS_PER_DAY
from hitmill.functions.labels import hour_label, report_file_name
from hitmill.functions.numbers import ratio
from hitmill.functions.status import REPORTED_STATUS_CODES
from hitmill.operators.hours import by_hour
from hitmill.reports import metrics
from hitmill.sinks.named_files import repartition_by_file

STATUS_FILE = "1.txt"
LINE_ORDER = ("key", "line_no")


def status_report(
    requests: DataFrame, codes: Sequence[str] = REPORTED_STATUS_CODES
) -> DataFrame:
    """Build the status report from parsed requests."""
    return render_status(metrics.status_hour_counts(requests), codes)


def ip_report(requests: DataFrame) -> DataFrame:
    """Build the client report from parsed requests."""
    return render_ips(metrics.ip_hour_counts(requests))


def url_report(requests: DataFrame) -> DataFrame:
    """Build the URL report from parsed requests."""
    return render_urls(metrics.url_second_counts(requests))


def latency_report(requests: DataFrame) -> DataFrame:
    """Build the latency report from parsed requests."""
    return render_latency(metrics.url_hour_time_sums(requests))


def render_status(
    counts: DataFrame, codes: Sequence[str] = REPORTED_STATUS_CODES
) -> DataFrame:
    """Render a total per code, then 24 hourly lines, from ``hits`` per ``hour`` and ``status``.

    An hourly line has a trailing space if the hour had any request, regardless of status code.
    """
    status_cols = {code: F.col(f"status_{code}") for code in codes}
    hour_text = F.concat(
        F.concat_ws(
            " ",
            *(_concat_as_string(code, ":", hits) for code, hits in status_cols.items()),
        ),
        F.when(F.col("hits") > 0, " ").otherwise(""),
    )
    hour_line = F.struct(
        "hour",
        _concat_as_string(hour_label(F.col("hour")), "\t", hour_text).alias("line"),
    )
    totals = F.array(
        *(
            _render_header(F.lit(code), F.sum(hits))
            for code, hits in status_cols.items()
        )
    )
    lines = F.concat(totals, F.sort_array(F.collect_list(hour_line))["line"])
    return (
        metrics.status_matrix(counts, codes)
        .agg(lines.alias("lines"))
        .select(
            F.lit(STATUS_FILE).alias("file"),
            F.lit("status").alias("key"),
            F.posexplode("lines").alias("line_no", "line"),
        )
    )


def render_ips(counts: DataFrame) -> DataFrame:
    """Render each client's total and 24 hourly counts from ``hits`` per ``ip`` and ``hour``."""
    return _render_hourly_blocks(
        _repartition_by_file(counts, "ip"),
        overall=F.sum("hits"),
        hourly=F.col("hits"),
        hour_text=lambda hits: _concat_as_string("\t\t", F.coalesce(hits, F.lit(0))),
    )


def render_latency(sums: DataFrame) -> DataFrame:
    """Render each URL's overall and 24 hourly means from hourly ``total_time`` and ``hits``."""
    return _render_hourly_blocks(
        _repartition_by_file(sums, "url"),
        overall=metrics.weighted_avg_time(),
        hourly=ratio(F.col("total_time"), F.col("hits")),
        hour_text=lambda mean: _concat_as_string("\t", F.coalesce(mean, F.lit(0.0))),
    )


def render_urls(counts: DataFrame) -> DataFrame:
    """Render URL totals and per-second counts from ``hits`` per ``url`` and ``time_of_day``."""
    block_window = Window.partitionBy("file", "key").orderBy("time_of_day")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_counts = _repartition_by_file(counts, "url").withColumns(
        {
            "place": F.row_number().over(block_window),
            "block_hits": F.sum("hits").over(unbounded_window),
        }
    )
    # The first row of each block also emits the header line.
    first_line_no = F.when(F.col("place") == 1, 0).otherwise(F.col("place"))
    return _render_lines(
        numbered_counts,
        line_nos=F.sequence(first_line_no, F.col("place")),
        overall=F.col("block_hits"),
        detail=_concat_as_string(F.col("time_of_day"), "\t", F.col("hits")),
    )


def _repartition_by_file(aggregates: DataFrame, key: str) -> DataFrame:
    """Repartition the small aggregates by output file to avoid shuffling the rendered lines."""
    keyed_df = aggregates.withColumnRenamed(key, "key")
    return repartition_by_file(
        keyed_df.withColumn("file", report_file_name(F.col("key")))
    )


def _render_hourly_blocks(
    partitioned_df: DataFrame,
    overall: Column,
    hourly: Column,
    hour_text: Callable[[Column], Column],
) -> DataFrame:
    blocks = partitioned_df.groupBy("file", "key").agg(
        overall.alias("overall"), by_hour(hourly).alias("profile")
    )
    hour = F.col("line_no") - 1
    return _render_lines(
        blocks,
        line_nos=F.sequence(F.lit(0), F.lit(HOURS_PER_DAY)),
        overall=F.col("overall"),
        detail=_concat_as_string(
            hour_label(hour), hour_text(F.try_element_at("profile", hour))
        ),
    )


def _render_lines(
    df: DataFrame, line_nos: Column, overall: Column, detail: Column
) -> DataFrame:
    line = F.when(
        F.col("line_no") == 0, _render_header(F.col("key"), overall)
    ).otherwise(detail)
    exploded_df = df.withColumn("line_no", F.explode(line_nos))
    return exploded_df.select("file", "key", "line_no", line.alias("line"))


def _render_header(key: Column, overall: Column) -> Column:
    return _concat_as_string(key, ":", overall, "\t")


def _concat_as_string(*parts: str | Column) -> Column:
    return F.concat(*(F.lit(part).cast("string") for part in parts))

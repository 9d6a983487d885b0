"""Per-client behavioural features based on request timing, URLs and response statuses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import to_epoch_micros, floor_micros
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio
from hitmill.functions.status import HTTP_NOT_FOUND, is_server_error

TIMING_FEATURES = ("log_hits", "hour_entropy", "log_peak_minute", "log_hits_per_minute")
URL_FEATURES = ("url_entropy", "distinct_url_share", "top_url_share", "post_share")
STATUS_FEATURES = (
    "not_found_share",
    "denied_share",
    "server_error_share",
    "redirect_share",
)
FEATURES = (*TIMING_FEATURES, *URL_FEATURES, *STATUS_FEATURES)


def build_client_features(requests: DataFrame) -> DataFrame:
    """Return one row per ``ip`` with its ``hits`` and the ``FEATURES`` columns, all non-null."""
    status = F.col("status")
    flags = {
        "post": F.upper("http_method") == "POST",
        "not_found": status == HTTP_NOT_FOUND,
        "denied": status.isin("401", "403"),
        "server_error": is_server_error(status),
        "redirect": status.startswith("3"),
    }
    minute = floor_micros(to_epoch_micros(F.col("logged_at")), timedelta(minutes=1))
    # Grouping sets count each client's requests per URL, hour of day and minute in a single pass.
    grouped_counts = (
        requests.filter(all_not_null("ip"))
        .select(
            "ip",
            "url",
            F.hour("logged_at").alias("hour"),
            minute.alias("minute"),
            *(condition.alias(flag) for flag, condition in flags.items()),
        )
        .groupingSets(
            [("ip", "url"), ("ip", "hour"), ("ip", "minute")],
            "ip",
            "url",
            "hour",
            "minute",
        )
        .agg(
            (F.grouping("hour") == 0).alias("by_hour"),
            F.count("*").alias("count"),
            *(F.count_if(flag).alias(flag) for flag in flags),
        )
    )

    def total(column: str) -> Column:
        return F.sum(F.when(F.col("by_hour"), F.col(column)))

    per_url, per_hour, per_minute = (
        F.when(F.col(key).isNotNull(), F.col("count"))
        for key in ("url", "hour", "minute")
    )
    features = {
        "log_hits": F.log(total("count")),
        "hour_entropy": _entropy(per_hour),
        "log_peak_minute": F.log(F.max(per_minute)),
        "log_hits_per_minute": F.log(F.avg(per_minute)),
        "url_entropy": _entropy(per_url),
        "distinct_url_share": ratio(F.count(per_url), F.sum(per_url)),
        "top_url_share": ratio(F.max(per_url), F.sum(per_url)),
        **{f"{flag}_share": ratio(total(flag), total("count")) for flag in flags},
    }
    return grouped_counts.groupBy("ip").agg(
        total("count").alias("hits"),
        *(F.coalesce(features[name], F.lit(0.0)).alias(name) for name in FEATURES),
    )


def _entropy(count: Column) -> Column:
    return F.log(F.sum(count)) - ratio(F.sum(count * F.log(count)), F.sum(count))

"""An additive model of expected response time, used as a baseline for later requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.clock import timestamp_literal
from hitmill.functions.urls import url_path
from hitmill.operators.joins import Lookup
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import deduplicate_requests, read_requests

# Grouping keys of each effect, from coarse to fine. Each is fitted to the residuals of the previous
# ones, so an unseen URL falls back to its folder, and an unseen folder to its status.
_FACTORS = (
    (),
    ("status",),
    ("folder", "status"),
    ("server_name", "hour"),
    ("url", "status"),
)

# The request count at which a group's effect is shrunk by half.
_SHRINKAGE_PRIOR_HITS = 2
_MEDIAN_ACCURACY = 200


def fit_effects(requests: DataFrame) -> list[Lookup]:
    """Fit additive effects on ``ln(1 + response_time)`` and return one lookup table per factor.

    Each effect is based on the median residual, which makes it robust to timeouts.
    """
    training = checkpoint(
        _with_factor_keys(requests).select(
            "request_id", "groups", F.log1p("response_time").alias("log_time")
        )
    )
    effects: list[Lookup] = []
    for index, factor in enumerate(_FACTORS):
        hits = F.count("*")
        median = F.percentile_approx(
            F.col("log_time") - F.col("explained"), 0.5, _MEDIAN_ACCURACY
        )
        shrinkage = hits / (hits + _SHRINKAGE_PRIOR_HITS) if factor else F.lit(1.0)
        grouped = _apply_effects(training, effects).groupBy(
            F.col("groups")[index].alias("group")
        )
        effect_table = grouped.agg(
            (shrinkage * median).alias("effect"), hits.alias("hits")
        )
        effects.append(Lookup(effect_table, ["group"], weight="hits"))
    return effects


def with_expected_time(requests: DataFrame, effects: Sequence[Lookup]) -> DataFrame:
    """Add ``expected_time`` in milliseconds, without using the row's own response time."""
    expected_time = F.greatest(F.expm1("explained"), F.lit(0.0))
    predictions = _apply_effects(_with_factor_keys(requests), effects)
    return predictions.select(*requests.columns, expected_time.alias("expected_time"))


def response_time_model(requests: DataFrame, predict_from: date) -> DataFrame:
    """Train on requests before ``predict_from`` and predict the response time of the rest."""
    valid = deduplicate_requests(
        requests.filter(F.col("response_time") >= 0),
        ["url", "logged_at", "response_time"],
        ["server_name", "status"],
    )
    is_training = F.col("logged_at") < timestamp_literal(predict_from)
    predicted = with_expected_time(
        valid.filter(~is_training), fit_effects(valid.filter(is_training))
    )
    return predicted.select("request_id", "response_time", "expected_time")


def _with_factor_keys(requests: DataFrame) -> DataFrame:
    """Add ``groups``: one join key per factor, hashed from its possibly null column values."""
    features = {
        "folder": F.substring_index(url_path(F.col("url")), "/", 2),
        "hour": F.hour("logged_at"),
    }
    hashes = (
        F.xxhash64(F.lit(index), *(features.get(name, name) for name in factor))
        for index, factor in enumerate(_FACTORS)
    )
    return requests.withColumn("groups", F.array(*hashes))


def _apply_effects(df: DataFrame, effects: Sequence[Lookup]) -> DataFrame:
    df = df.withColumn("explained", F.lit(0.0))
    for index, lookup in enumerate(effects):
        keyed = df.withColumn("group", F.col("groups")[index])
        df = (
            lookup.attach(keyed, spread_by="request_id", how="left")
            .withColumn(
                "explained", F.col("explained") + F.coalesce("effect", F.lit(0.0))
            )
            .select(*df.columns)
        )
    return df


def query_response_time_model(
    spark: SparkSession, data_dir: str, predict_from: date = date(2024, 3, 11)
) -> DataFrame:
    """Predict response times in the requests table from ``predict_from`` on, using earlier rows."""
    return response_time_model(read_requests(spark, data_dir), predict_from)

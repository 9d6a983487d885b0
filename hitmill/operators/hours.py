"""Dense 24-hour profiles from sparse hourly metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.clock import HOURS_PER_DAY


def explode_hours() -> Column:
    """Return a generator expression that yields one row for each hour from 0 to 23."""
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))


def by_hour(value: Column) -> Column:
    """Aggregate a group's rows, one per ``hour``, into a map of at most 24 entries."""
    return F.map_from_entries(F.collect_list(F.struct("hour", value)))


def fill_missing_hours(
    hourly: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, int | float],
    group_aggs: Mapping[str, Column],
) -> DataFrame:
    """Expand one row per key and observed ``hour`` into 24 rows per key.

    ``defaults`` maps the columns to keep to their fill value for missing hours. ``group_aggs``
    defines per-key aggregates that are added to each of the key's 24 rows.
    """
    profiles = hourly.groupBy(*keys).agg(
        by_hour(F.struct(*defaults)).alias("profile"),
        *(aggregate.alias(name) for name, aggregate in group_aggs.items()),
    )
    observed = F.try_element_at("profile", F.col("hour"))
    return profiles.withColumn("hour", explode_hours()).select(
        *keys,
        "hour",
        *(
            F.coalesce(observed[name], F.lit(value)).alias(name)
            for name, value in defaults.items()
        ),
        *group_aggs,
    )

"""Running sums, ranks and lags over groups that are too large for one task.

A window function processes each group in a single task. These operators split every group into
slices of consecutive rows, identified by the ``slice`` column, process the slices in parallel, and
pass only a few rows per slice through the group-level window.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.functions.clock import to_micros
from hitmill.plans.lineage import checkpoint

SLICE = "slice"
TIME_SLICE = timedelta(minutes=10)


def slice_by_value(df: DataFrame, value: Column, width: int) -> DataFrame:
    """Bucket rows ordered by the integer ``value`` into fixed-width slices, with no extra scan."""
    # Keep the slice non-nullable. Otherwise Spark would add a null filter to one side of a join on
    # it, and could no longer reuse the upstream computation for both sides.
    return df.withColumn(
        SLICE, F.coalesce(value - F.pmod(value, F.lit(width)), F.lit(0))
    )


def slice_by_time(
    df: DataFrame, epoch_micros: Column, span: timedelta = TIME_SLICE
) -> DataFrame:
    """Bucket rows ordered by ``epoch_micros`` into slices of duration ``span``."""
    return slice_by_value(df, epoch_micros, to_micros(span))


def slice_by_range(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into similarly sized slices; list the group keys first in ``order_by``.

    Range boundaries are sampled, so the result is checkpointed to give all readers the same slices.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


def running_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``sums``.

    ``totals`` maps additional column names to the entry of ``sums`` whose group total they hold.
    Keys must not be null.
    """
    totals = totals or {}
    group_window = Window.partitionBy(*keys)
    prior_slices = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*keys, SLICE)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *keys,
            SLICE,
            *(
                F.coalesce(F.sum(name).over(prior_slices), F.lit(0)).alias(name)
                for name in sums
            ),
            *(
                F.sum(name).over(group_window).alias(total)
                for total, name in totals.items()
            ),
        )
    )
    window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        name: F.col(name) + F.sum(value).over(window) for name, value in sums.items()
    }
    return (
        sliced.join(slice_offsets, [*keys, SLICE]).withColumns(running_cols).drop(SLICE)
    )


def with_previous_row(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row in the group, or null.

    ``order_by`` must have no ties.
    """
    previous_row = F.lag(F.struct(*columns))
    slice_window = _slice_window(keys, order_by)
    lagged = sliced.withColumns(
        {
            "previous": previous_row.over(slice_window),
            "is_last": F.lead(F.lit(True)).over(slice_window).isNull(),
        }
    ).withColumn("is_first", F.col("previous").isNull())
    first_rows = (
        lagged.filter(F.col("is_first") | F.col("is_last"))
        .withColumn(
            "previous", previous_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter("is_first")
    )
    return (
        lagged.filter(~F.col("is_first"))
        .unionByName(first_rows)
        .drop(SLICE, "is_first", "is_last")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number as ``place``.

    No slicing is needed: for ``n`` up to 1,000, Spark applies the limit in every task before the
    shuffle, so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def argmax(value: Column, score: Column) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``score``, or the smallest on ties."""
    sort_key = F.struct((-score).alias("depth"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def _slice_window(keys: Sequence[str], order_by: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE).orderBy(*order_by)

"""Tests that the skew-safe operators match their naive equivalents and distribute hot keys."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitmill.operators.joins import SALT, HotKeySalter, Lookup
from hitmill.operators.ordered import (
    SLICE,
    argmax,
    running_sums,
    slice_by_range,
    top_n_per_group,
    with_previous_row,
)
from hitmill.session import session_settings
from tests.helpers import make_df, collect_sorted

SERIES = st.dictionaries(
    st.tuples(st.sampled_from("aab"), st.integers(-30, 30)),
    st.integers(-5, 5),
    min_size=15,
)


def make_sliced_df(spark, series):
    rows = [
        (key, position, value, position // 7)
        for (key, position), value in series.items()
    ]
    return make_df(spark, f"key string, position int, value int, {SLICE} int", rows)


def iter_sorted_groups(series):
    for _, entries in itertools.groupby(
        sorted(series.items()), key=lambda entry: entry[0][0]
    ):
        yield [(*sort_key, value) for sort_key, value in entries]


@given(SERIES)
def test_running_sums_accumulate_across_slices(spark, series):
    expected = []
    for group in iter_sorted_groups(series):
        sums = list(itertools.accumulate(value for *_, value in group))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]
    result_df = running_sums(
        make_sliced_df(spark, series),
        ["key"],
        ["position"],
        {"sum": F.col("value")},
        {"total": "sum"},
    )
    assert collect_sorted(result_df) == expected


@given(SERIES)
def test_with_previous_row_crosses_slice_boundaries(spark, series):
    expected = []
    for group in iter_sorted_groups(series):
        lagged_positions = [None] + [(position,) for _, position, _ in group]
        expected += [(*row, previous) for row, previous in zip(group, lagged_positions)]
    result_df = with_previous_row(
        make_sliced_df(spark, series), ["key"], ["position"], ["position"]
    )
    assert collect_sorted(result_df) == expected


def test_slice_by_range_splits_hot_key_and_preserves_order(spark):
    df = spark.range(4_000).withColumn("key", F.greatest("id", F.lit(3_000)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sliced_df = slice_by_range(df, ["key", "id"])
    assert max(count for _, count in sliced_df.groupBy(SLICE).count().collect()) < 1_000
    ranked_df = running_sums(sliced_df, ["key"], ["id"], {"place": F.lit(1)}).select(
        "id", "place"
    )
    assert collect_sorted(ranked_df) == [
        (n, n + 1 if n <= 3_000 else 1) for n in range(4_000)
    ]


def test_ties_are_broken_by_smallest_value(spark):
    df = make_df(
        spark,
        "key int, url string, hits int",
        [(1, u, 2) for u in ("b", "a", "B", None)],
    )
    assert df.select(argmax(F.col("url"), F.col("hits"))).first()[0] == "B"
    top_df = top_n_per_group(df.dropna(), ["key"], [F.desc("hits"), "url"], 2)
    assert collect_sorted(top_df.select("place", "url")) == [(1, "B"), (2, "a")]


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 100)
    return spark.range(2_000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_regular_join(skewed, each_join_strategy, how):
    counts_df = skewed.filter("key <> 7").groupBy("key").count()
    joined_df = Lookup(counts_df, ["key"], weight="count").attach(
        skewed, spread_by="id", how=how
    )
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(counts_df, "key", how)
    )


def test_only_hot_keys_are_salted(skewed):
    counts_df = skewed.groupBy("key").count()
    salter = HotKeySalter(counts_df, ["key"], "count", rows_per_task=250)
    salted_counts_df = (
        salter.scatter(skewed, spread_by="id").groupBy("key", SALT).count()
    )
    assert salted_counts_df.select(F.max("count")).first()[0] < 300
    assert salter.replicate(counts_df).count() == counts_df.count() + 3

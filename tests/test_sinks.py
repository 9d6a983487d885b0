"""Tests that sinks are idempotent and recover from interrupted writes."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitmill.filesystem import HadoopDirectory
from hitmill.sinks import task_files
from hitmill.sinks.append import append_batch, append_missing
from hitmill.sinks.commits import LoadId
from hitmill.sinks.layered_table import LayeredTable
from hitmill.sinks.merged_table import MergedTable
from hitmill.sinks.named_files import (
    MANIFEST,
    list_named_files,
    read_named_files,
    write_named_files,
)
from tests.helpers import (
    make_df,
    read_report_texts,
    collect_sorted,
    stopping_at,
    count_stored_rows,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
COUNTS_SCHEMA = "day date, hits bigint"


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("hits").alias("hits"))


def daily_table(spark, path):
    return MergedTable(spark, str(path), COUNTS_SCHEMA, "day", add_up)


def layered_table(spark, path):
    return LayeredTable(spark, str(path), COUNTS_SCHEMA, add_up)


def make_daily_hits_df(spark, num_days):
    day = F.date_from_unix_date(F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        day.alias("day"), F.lit(1).alias("hits")
    )


def test_file_larger_than_one_batch_round_trips(spark, tmp_path):
    lines = spark.range(60_000).select(
        F.when(F.col("id") < 59_998, "large.txt").otherwise("small.gz").alias("file"),
        (F.col("id") % 59_998).cast("int").alias("line_no"),
        F.repeat(F.lit("é\r"), (F.col("id") % 30).cast("int")).alias("line"),
    )
    directory = HadoopDirectory(spark, str(tmp_path))
    assert write_named_files(lines, directory, ["line_no"]) == 2
    file_names = make_df(
        spark,
        "file string",
        [("large.txt",), ("small.gz",), ("small.gz",), ("absent",)],
    )
    assert collect_sorted(read_named_files(file_names, directory)) == collect_sorted(
        lines
    )


def test_failed_task_keeps_existing_file_and_leaves_no_temp_file(tmp_path):
    def failing_batches():
        yield pa.record_batch({"file": ["a.txt"], "line": ["new"]})
        raise ConnectionError

    (tmp_path / "a.txt").write_text("old\n")
    with pytest.raises(ConnectionError):
        list(task_files.write_files(f"file:{tmp_path}", failing_batches()))
    assert [path.name for path in tmp_path.iterdir()] == ["a.txt"]
    assert read_report_texts(tmp_path) == {"a.txt": "old\n"}


@pytest.mark.parametrize("name", ["../a.txt", "a/b.txt", "..", ""])
def test_rejects_path_as_file_name(tmp_path, name):
    batch = pa.record_batch({"file": [name], "line": ["x"]})
    with pytest.raises(ValueError, match="plain file name"):
        list(task_files.write_files(f"file:{tmp_path}", [batch]))


def test_overlapping_appends_are_deduplicated_by_key(spark, tmp_path):
    for rows in (
        [(MONDAY, 1), (MONDAY, 2)],
        [(MONDAY, 2), (MONDAY, 3), (TUESDAY, 4)],
        [],
    ):
        append_missing(
            make_df(spark, "day date, id int", rows), str(tmp_path), "id", ["day"]
        )
    assert collect_sorted(spark.read.parquet(str(tmp_path)).select("id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    uncommitted_dir = tmp_path / "batch=0" / "_temporary" / "0" / "task_1_0000_m_000000"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [1]}), uncommitted_dir / "part-0.parquet")
    for _ in range(2):
        append_batch(spark.range(2), str(tmp_path), ["id"], batch_id=0)
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(0, 0), (1, 0)]


@pytest.mark.parametrize("open_table", [daily_table, layered_table])
def test_merge_is_idempotent_per_load_id(spark, tmp_path, open_table):
    table = open_table(spark, tmp_path)
    assert collect_sorted(table.read()) == []
    changes = make_df(spark, COUNTS_SCHEMA, [(MONDAY, 1), (TUESDAY, 10)])
    for load_id in (
        LoadId("a"),
        LoadId("b", 0),
        LoadId("b", 1),
        LoadId("a"),
        LoadId("b", 0),
        LoadId("b", 1),
    ):
        table.merge(load_id, changes)
    assert collect_sorted(table.read()) == [(MONDAY, 3), (TUESDAY, 30)]


@pytest.mark.parametrize("open_table", [daily_table, layered_table])
def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, open_table):
    table = open_table(spark, tmp_path)
    changes = make_df(spark, COUNTS_SCHEMA, [(MONDAY, 1)])
    table.merge(LoadId("a"), changes)
    with stopping_at(HadoopDirectory, "rename"):
        table.merge(LoadId("b"), changes)
    before = table.read()
    table.merge(LoadId("b"), changes)
    assert collect_sorted(before) == [(MONDAY, 1)]
    assert collect_sorted(table.read()) == [(MONDAY, 2)]


def test_superseded_folders_lists_only_unreferenced_versions(spark, tmp_path):
    table = daily_table(spark, tmp_path)
    for load_name, day in (("a", MONDAY), ("b", TUESDAY), ("c", TUESDAY)):
        table.merge(LoadId(load_name), make_df(spark, COUNTS_SCHEMA, [(day, 1)]))
    [superseded] = table.superseded_folders()
    assert "version=00000002" in superseded


def test_small_load_into_large_table_writes_only_its_own_rows(spark, tmp_path):
    table = layered_table(spark, tmp_path)
    table.merge(LoadId("large"), make_daily_hits_df(spark, 20_000))
    table.merge(LoadId("small"), make_daily_hits_df(spark, 40))
    assert count_stored_rows(tmp_path) == 20_040
    before = collect_sorted(table.read())
    table.compact()
    table.merge(LoadId("small"), make_daily_hits_df(spark, 40))
    assert collect_sorted(table.read()) == before
    assert [hits for _, hits in before] == [2] * 40 + [1] * 19_960
    assert len(table.superseded_folders()) == 2


def test_tiered_compaction_limits_layer_count(spark, tmp_path):
    table = layered_table(spark, tmp_path)
    for batch_id in range(10):
        table.merge(LoadId("stream", batch_id), make_daily_hits_df(spark, 1))
        table.compact_tiers(per_tier=3)
    assert len(table.read().inputFiles()) == 2
    assert table.read().first().hits == 10


def test_listing_with_manifest_spans_multiple_partitions(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create(MANIFEST)
    lines = spark.range(200).selectExpr("string(id) AS file", "'' AS line")
    for _ in range(2):
        write_named_files(lines, directory, ["line"])
    file_names = list_named_files(spark, directory)
    assert collect_sorted(file_names) == collect_sorted(lines.select("file"))
    assert (
        max(
            count
            for _, count in file_names.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )


def test_listing_without_manifest_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(task_files, "_NAMES_PER_PAGE", 2)
    for name in "abcde":
        (tmp_path / name).touch()
    assert [len(page) for page in task_files.list_files(f"file:{tmp_path}", [])] == [
        2,
        2,
        1,
    ]

"""Tests for the tables that are loaded incrementally, one batch at a time."""

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from hitmill.loads import archive, ingest
from hitmill.loads.daily_status import apply_delivery, read_daily_status
from hitmill.loads.ip_totals import compact_ip_totals, read_ip_totals, upsert_ip_totals
from hitmill.loads.url_hour_latency import (
    compact_url_hour_latency,
    merge_url_hour_latency,
    read_url_hour_latency,
)
from hitmill.sources.log_files import read_logs
from tests.helpers import (
    at,
    snapshot_file_versions,
    make_log_line,
    make_requests_df,
    collect_sorted,
    make_access_log_df,
    stopping_at,
    write_log,
)

# Synthetic invalid lines, one per rejection reason.
REJECT_REASON_BY_LINE = {
    " \t": "blank",
    "worker started": "no_time",
    make_log_line(day="30/Feb/2024"): "no_date",
    "- [05/Jan/2024:09:15:42 +0800]": "no_request",
}


def test_ingest_is_idempotent_across_interruptions_and_reruns(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    lines_df = make_access_log_df(
        spark, [make_log_line(), make_log_line(), *REJECT_REASON_BY_LINE]
    )
    with stopping_at(ingest, "append_missing", call=2):
        ingest.ingest_requests(lines_df.union(lines_df), *paths)
    for _ in range(2):
        ingest.ingest_requests(lines_df.union(lines_df), *paths)

    outcomes_df = ingest.read_outcomes(spark, *paths).select("line_id", "outcome")
    assert collect_sorted(outcomes_df) == list(
        enumerate(["loaded", "loaded", *REJECT_REASON_BY_LINE.values()])
    )
    assert (
        dict(collect_sorted(spark.read.parquet(paths[1]).select("line", "reason")))
        == REJECT_REASON_BY_LINE
    )
    assert (tmp_path / "table" / "log_date=2024-01-05").is_dir()


def test_ingest_prunes_old_partitions_and_still_drops_late_duplicates(spark, tmp_path):
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    old_df = make_access_log_df(spark, [make_log_line(), "junk"])
    new_df = make_access_log_df(
        spark, [make_log_line(day="06/Jan/2024"), "junk"], first_id=2
    )
    new_df = new_df.withColumn(
        "shipped_at", F.col("shipped_at") + F.expr("INTERVAL 400 DAYS")
    )
    ingest.ingest_requests(old_df, *paths)
    older_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in older_files:
        path.write_bytes(b"damaged for the test: opening this fails")
    ingest.ingest_requests(new_df, *paths)
    for path, content in older_files.items():
        path.write_bytes(content)
    ingest.ingest_requests(old_df.union(new_df), *paths)
    assert [row[0] for row in collect_sorted(ingest.read_outcomes(spark, *paths))] == [
        0,
        1,
        2,
        3,
    ]


def test_archive_partitions_all_lines_by_day(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    log_dir.mkdir()
    day_by_line = {
        make_log_line(): "2024-01-05",
        "": "undated",
        "\ufeffmarked": "undated",
    }
    for file_index in range(6):
        write_log(log_dir / f"{file_index}.log", day_by_line)
    versions_before = snapshot_file_versions(log_dir)
    archive.archive_logs(spark, str(log_dir), str(output_dir), lines_per_file=4)
    expected = sorted([(day, line) for line, day in day_by_line.items()] * 6)
    assert collect_sorted(archive.read_archive(spark, str(output_dir))) == expected
    assert len(list((output_dir / "day=2024-01-05").glob("*.gz"))) == 2
    assert (
        read_logs(spark, str(output_dir)).count() == 18
        and snapshot_file_versions(log_dir) == versions_before
    )
    with pytest.raises(FileExistsError):
        archive.archive_logs(spark, str(log_dir), str(output_dir))


def test_archive_raises_when_lines_are_missing(spark, tmp_path, monkeypatch):
    original_read_archive = archive.read_archive
    monkeypatch.setattr(
        archive, "read_archive", lambda *args: original_read_archive(*args).limit(1)
    )
    log_path = write_log(tmp_path / "log", [make_log_line()] * 2)
    with pytest.raises(OSError, match="2024-01-05"):
        archive.archive_logs(spark, log_path, str(tmp_path / "out"))


def test_merged_mean_latency_is_weighted_by_request_count(spark, tmp_path):
    times_by_batch = {"first": [10, 20], "second": [60], "empty": [None]}
    for batch_id in ("first", "second", "first", "empty"):
        requests_df = make_requests_df(
            spark, ({"response_time": time} for time in times_by_batch[batch_id])
        )
        merge_url_hour_latency(requests_df, str(tmp_path), batch_id)
    assert collect_sorted(read_url_hour_latency(spark, str(tmp_path))) == [
        ("a", 0, 90, 3, 30.0)
    ]
    compact_url_hour_latency(spark, str(tmp_path))
    assert collect_sorted(read_url_hour_latency(spark, str(tmp_path))) == [
        ("a", 0, 90, 3, 30.0)
    ]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_ip_totals_are_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            {"request_id": 9, "logged_at": at(hours=1), "url": "old"},
            {"ip": "", "url": "b"},
        ],
        [
            {"request_id": 5, "logged_at": at(hours=2), "url": "tied"},
            {"logged_at": None},
        ],
        [{"request_id": 6, "logged_at": at(hours=2), "url": None}],
    ]
    for index in order:
        upsert_ip_totals(
            make_requests_df(spark, batches[index]), str(tmp_path), f"load {index}"
        )
        if index == order[1]:
            compact_ip_totals(spark, str(tmp_path))
    assert collect_sorted(read_ip_totals(spark, str(tmp_path))) == [
        ("", 1, at(), at(), "b"),
        ("10.0.0.1", 3, at(hours=1), at(hours=2), None),
    ]


def test_late_arriving_lines_update_only_affected_partitions(spark, tmp_path):
    history = [
        make_log_line(day="01/Jan/2024"),
        make_log_line(),
        make_log_line(tail="404"),
    ]
    late_df = make_access_log_df(
        spark, [make_log_line(), make_log_line(day="01/Jan/2001")]
    )
    apply_delivery(make_access_log_df(spark, history), str(tmp_path), "history")
    versions_before = snapshot_file_versions(tmp_path)
    assert apply_delivery(late_df, str(tmp_path), "late") == [
        "2001-01-01",
        "2024-01-05",
    ]
    versions_after = snapshot_file_versions(tmp_path)
    assert versions_before.items() <= versions_after.items()
    assert not any(
        "2024-01-01" in str(path)
        for path in versions_after.keys() - versions_before.keys()
    )

    assert apply_delivery(late_df, str(tmp_path), "late") == []
    assert snapshot_file_versions(tmp_path) == versions_after
    assert collect_sorted(read_daily_status(spark, str(tmp_path))) == [
        (date(2001, 1, 1), "200", 1, 1, True),
        (date(2024, 1, 1), "200", 1, 0, False),
        (date(2024, 1, 5), "200", 2, 1, True),
        (date(2024, 1, 5), "404", 1, 0, True),
    ]

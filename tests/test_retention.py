"""Tests for rolling up expired requests into hourly aggregates."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from hitmill.filesystem import ScratchDirectory
from hitmill.loads.retention import DETAIL, SUMMARY, RequestRetentionStore
from hitmill.sinks.commits import CommitLog
from tests.helpers import (
    at,
    snapshot_file_versions,
    make_requests_df,
    collect_sorted,
    stopping_at,
    count_stored_rows,
)

OLDEST = date(2024, 3, 8)
OLD = date(2024, 3, 9)
RECENT = date(2024, 3, 10)
REQUESTS = [
    {"logged_at": at(days=-2), "url": None, "status": None, "response_time": None},
    {"logged_at": at(days=-1), "response_time": 2**62},
    {"logged_at": None, "shipped_at": at(days=-1), "response_time": 2**62},
    {"logged_at": at(hours=2.5)},
]
ROWS_AFTER_EXPIRY = [
    (OLDEST, 0, None, None, SUMMARY, 1, None),
    (OLD, 0, "a", "200", SUMMARY, 2, 2.0**62),
    (RECENT, 2, "a", "200", DETAIL, 1, 10.0),
]


@pytest.fixture
def store(spark, tmp_path):
    requests = make_requests_df(spark, REQUESTS)
    retention_store = RequestRetentionStore(spark, str(tmp_path))
    retention_store.add(requests.union(requests), "first")
    return retention_store


def test_late_rows_update_expired_day_without_rewriting_other_partitions(
    spark, store, tmp_path
):
    assert store.expire(RECENT) == []
    before = snapshot_file_versions(tmp_path)
    late_requests = make_requests_df(
        spark, [*REQUESTS, {"logged_at": at(days=-1), "response_time": None}]
    )
    for _ in range(2):
        store.add(late_requests.filter("request_id >= 3"), "late, with a copy")
        assert store.expire(RECENT) == []
    assert collect_sorted(store.hourly_figures()) == [
        ROWS_AFTER_EXPIRY[0],
        (OLD, 0, "a", "200", SUMMARY, 3, 2.0**62),
        ROWS_AFTER_EXPIRY[2],
    ]
    after = snapshot_file_versions(tmp_path)
    assert before.items() <= after.items()
    written_partitions = {
        path.parent.name for path in after.keys() - before if path.suffix == ".parquet"
    }
    assert written_partitions == {f"log_date={OLD}"}
    assert count_stored_rows(tmp_path / DETAIL) == 1
    assert not {"ip", "request_id"} & set(
        spark.read.parquet(str(tmp_path / SUMMARY)).columns
    )


def test_expiry_interrupted_before_or_after_commit_can_be_retried(store, tmp_path):
    for target_class, method_name in (
        (CommitLog, "append"),
        (ScratchDirectory, "remove"),
    ):
        with stopping_at(target_class, method_name):
            store.expire(RECENT)
        assert sum(row.hits for row in store.hourly_figures().collect()) == len(
            REQUESTS
        )
    assert store.expire(RECENT) == []
    assert collect_sorted(store.hourly_figures()) == ROWS_AFTER_EXPIRY
    assert count_stored_rows(tmp_path / DETAIL) == 1


def test_detail_from_earlier_run_is_expired_and_reported_but_not_deleted(
    spark, store, tmp_path
):
    before = snapshot_file_versions(tmp_path / DETAIL)
    reopened_store = RequestRetentionStore(spark, str(tmp_path))
    undeleted_paths = reopened_store.expire(RECENT)
    assert [Path(urlparse(path).path).name for path in undeleted_paths] == [
        f"log_date={day}" for day in (OLDEST, OLD)
    ]
    assert reopened_store.expire(RECENT) == undeleted_paths
    assert snapshot_file_versions(tmp_path / DETAIL) == before
    assert reopened_store.read(DETAIL).count() == 1
    assert collect_sorted(reopened_store.hourly_figures()) == ROWS_AFTER_EXPIRY


def test_request_with_null_timestamps_is_stored_once_and_never_expires(spark, tmp_path):
    store = RequestRetentionStore(spark, str(tmp_path))
    assert store.expire(RECENT) == store.hourly_figures().collect() == []
    for delivery in ("first", "second"):
        store.add(
            make_requests_df(spark, [{"logged_at": None, "shipped_at": None}]), delivery
        )
    store.expire(date.max)
    assert collect_sorted(store.hourly_figures()) == [
        (None, None, "a", "200", DETAIL, 1, 10.0)
    ]

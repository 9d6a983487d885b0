"""Tests for the streaming jobs, covering checkpoint restarts and replay of the last batch."""

import gzip
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hitmill.session import session_settings
from hitmill.sources.log_files import read_log_stream
from hitmill.sources.tables import SCHEMAS
from hitmill.streaming import alerts, ingest, live_reports, visits, windows
from hitmill.streaming.batches import read_table_stream
from tests.helpers import (
    SMALL_LOG,
    make_arrow_table,
    at,
    make_log_line,
    read_report_texts,
    make_request_rows,
    collect_sorted,
    make_access_log_rows,
    count_stored_rows,
    write_log,
)


class BatchFeeder:
    """Feeds batches to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, folder: Path, table: str, job) -> None:
        self.out = str(folder / "out")
        self.progress = str(folder / "progress")
        self._spark = spark
        self._folder = folder
        self._table = table
        self._job = job
        self._inbox = folder / "inbox"
        self._inbox.mkdir(parents=True)

    def send(self, rows) -> None:
        file_name = f"{len(list(self._inbox.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(SCHEMAS[self._table], rows), self._inbox / file_name
        )
        self._run()

    def send_and_crash(self, rows) -> None:
        """Send a batch, then delete its checkpoint commit and restart so Spark replays it.

        This simulates a crash after the output is written but before the batch is committed.
        """
        skip_no_data_batches = {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"
        }
        with session_settings(self._spark, skip_no_data_batches):
            self.send(rows)
        commits_dir = self._folder / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        self._run()

    def state_rows(self) -> int:
        return self._spark.read.format("statestore").load(self.progress).count()

    def _run(self) -> None:
        stream = read_table_stream(self._spark, str(self._inbox), self._table)
        writer = self._job(stream, self.out, self.progress)
        writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_request(logged_minute: float | None, shipped_minute: float, **fields) -> dict:
    """Build a request with its logged and shipped times given in minutes after 02:00."""
    logged_at = None if logged_minute is None else at(hours=2, minutes=logged_minute)
    return {
        "logged_at": logged_at,
        "shipped_at": at(hours=2, minutes=shipped_minute),
        **fields,
    }


def test_status_report_is_updated_after_each_batch(spark, tmp_path):
    feeder = BatchFeeder(
        spark, tmp_path, "access_log", live_reports.stream_status_report
    )
    feeder.send(make_access_log_rows([make_log_line(), None]))
    assert read_report_texts(Path(feeder.out))["1.txt"].startswith(
        "200:1\t\n400:0\t\n404:0\t\n"
    )
    feeder.send_and_crash(
        make_access_log_rows([make_log_line(), make_log_line(tail="404")])
    )
    lines = read_report_texts(Path(feeder.out))["1.txt"].splitlines()
    assert (len(lines), lines[0], lines[12]) == (
        27,
        "200:2\t",
        "9:00-10:00\t200:2 400:0 404:1 ",
    )


def test_live_report_streams_log_directory_one_file_per_batch(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    log_dir.mkdir()
    for name in ("a.log", "b.log"):
        write_log(log_dir / name, SMALL_LOG)
    lines = read_log_stream(spark, str(log_dir), files_per_batch=1)
    writer = live_reports.stream_status_report(
        lines, str(output_dir), str(tmp_path / "progress")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert read_report_texts(output_dir)["1.txt"].startswith(
        "200:6\t\n400:2\t\n404:2\t\n"
    )


def test_client_counts_accumulate_across_batches(spark, tmp_path):
    feeder = BatchFeeder(
        spark, tmp_path, "access_log", live_reports.stream_ip_hour_counts
    )
    feeder.send(make_access_log_rows([make_log_line(), make_log_line("::1")]))
    feeder.send(make_access_log_rows(["junk"]))
    feeder.send_and_crash(make_access_log_rows([make_log_line()]))
    counts = live_reports.read_ip_hour_counts(spark, feeder.out)
    assert collect_sorted(counts) == [("10.0.0.1", 9, 2), ("::1", 9, 1)]


def test_only_changed_urls_are_published(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, "access_log", live_reports.stream_url_latency)
    feeder.send(
        make_access_log_rows([make_log_line(), make_log_line(), make_log_line(url="/")])
    )
    feeder.send_and_crash(make_access_log_rows([make_log_line(tail="200 1 90")]))
    feeder.send(make_access_log_rows([make_log_line(tail="200 1 10")]))
    published = spark.read.parquet(feeder.out).select("batch", "url")
    assert collect_sorted(published) == [(0, ""), (0, "a/b"), (1, "a/b"), (2, "a/b")]
    latest = live_reports.read_url_latency(spark, feeder.out)
    assert collect_sorted(latest) == [("", 1, 30, 30, 30.0), ("a/b", 4, 160, 90, 40.0)]
    assert not any("/batch=" in path for path in latest.inputFiles())


def test_rotated_files_are_ingested_once_regardless_of_age(spark, tmp_path):
    log_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("logs", "out", "progress")
    )
    log_dir.mkdir()
    log_bytes = f"{make_log_line()}\n\n{make_log_line(tail='200')}".encode()
    file_batches = [
        {"a:1": log_bytes, "_b.log": log_bytes},
        {"c.log.gz": gzip.compress(log_bytes), "d.log": b""},
    ]
    for months_old, files in enumerate(file_batches):
        for name, content in files.items():
            (log_dir / name).write_bytes(content)
            os.utime(log_dir / name, (0, at(days=-30 * months_old).timestamp()))
        writer = ingest.stream_log_folder(
            spark, str(log_dir), str(output_dir), str(checkpoint_dir)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted(ingest.summarize_files(spark, str(output_dir))) == [
        ("a:1", 3, 1),
        ("c.log.gz", 3, 1),
    ]


def test_ingest_deduplicates_across_batches(spark, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")

    def job(lines, output_dir, checkpoint_dir):
        return ingest.stream_ingest_requests(
            lines, output_dir, quarantine_dir, checkpoint_dir
        )

    feeder = BatchFeeder(spark, tmp_path, "access_log", job)
    rows = make_access_log_rows([make_log_line(), "junk", make_log_line(), None])
    feeder.send(rows[:2] * 2)
    feeder.send_and_crash(rows)
    assert collect_sorted(ingest.read_ingested_requests(spark, feeder.out)) == [
        (line_id, "web", "10.0.0.1", "09:15:42", 9, "a/b", "200", 30)
        for line_id in (0, 2)
    ]
    quarantined = spark.read.parquet(quarantine_dir).select("line_id", "line")
    assert collect_sorted(quarantined) == [(1, "junk"), (3, None)]


def test_windows_aggregate_on_time_rows_and_other_rows_go_to_late_output(
    spark, tmp_path
):
    batches = [
        [
            make_request(4, 4, status="503"),
            make_request(14, 14, server_name="other"),
            make_request(999, 14),
        ],
        [
            make_request(4, 14, response_time=30),
            make_request(3.99, 14),
            make_request(None, 14),
        ],
        [make_request(120, 120, response_time=None)],
    ]
    window_feeder = BatchFeeder(
        spark, tmp_path / "windows", "requests", windows.stream_error_windows
    )
    late_feeder = BatchFeeder(
        spark, tmp_path / "late", "requests", windows.stream_late_requests
    )
    for feeder in (window_feeder, late_feeder):
        feeder.send(make_request_rows(batches[0]))
        feeder.send_and_crash(make_request_rows(batches[1]))
        feeder.send(make_request_rows(batches[2]))
    result = windows.read_error_windows(spark, window_feeder.out).filter(
        "server_name = 'app'"
    )
    assert collect_sorted(result.drop("server_name")) == [
        (at(hours=2, minutes=-5), 2, 1, 20.0),
        (at(hours=2), 2, 1, 20.0),
        (at(hours=4, minutes=-5), 1, 0, None),
        (at(hours=4), 1, 0, None),
    ]
    assert window_feeder.state_rows() == 2
    assert spark.read.parquet(late_feeder.out).count() == 3


def test_unranked_url_can_enter_top_n_in_later_batch(spark, tmp_path):
    def job(requests, output_dir, checkpoint_dir):
        return windows.stream_top_urls(requests, output_dir, checkpoint_dir, size=2)

    feeder = BatchFeeder(spark, tmp_path, "requests", job)
    feeder.send(make_request_rows(make_request(1, 1, url=url) for url in "aaaabbbcc"))
    feeder.send_and_crash(make_request_rows([make_request(59, 65, url="c")]))
    feeder.send(
        make_request_rows(
            [make_request(59, 66, url="c"), make_request(59, 66, url=None)]
        )
    )
    feeder.send(make_request_rows([make_request(80, 80, url="")]))
    assert collect_sorted(windows.read_top_urls(spark, feeder.out)) == [
        (at(hours=2), 1, "a", 4),
        (at(hours=2), 2, "c", 4),
        (at(hours=3), 1, "", 1),
    ]
    assert feeder.state_rows() == 1


def test_out_of_order_row_merges_two_visits(spark, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, "requests", visits.stream_ip_visits)
    feeder.send(make_request_rows([make_request(0, 0), make_request(40, 40)]))
    excluded_requests = [make_request(20, 40), make_request(40, 40, ip=None)]
    feeder.send_and_crash(make_request_rows([make_request(30, 40), *excluded_requests]))
    feeder.send(
        make_request_rows(
            make_request(minute, minute, body_bytes=None) for minute in (70.5, 90)
        )
    )
    assert collect_sorted(
        visits.read_ip_visits(spark, feeder.out, feeder.progress).drop("ip")
    ) == [
        (at(hours=2), at(hours=2, minutes=40), 3, 300),
        (at(hours=2, minutes=70.5), at(hours=2, minutes=90), 2, 0),
    ]
    assert (spark.read.parquet(feeder.out).count(), feeder.state_rows()) == (1, 1)


def test_failure_streak_spans_batches_and_alerts_once(spark, tmp_path):
    statuses = (
        ["404"] * 4
        + ["200"]
        + ["401"] * 3
        + [None]
        + ["404"] * 9
        + ["500"]
        + ["403"] * 5
    )
    rows = make_request_rows(
        make_request(None, n * 7, status=status) for n, status in enumerate(statuses)
    )
    feeder = BatchFeeder(spark, tmp_path, "requests", alerts.stream_failure_alerts)
    feeder.send(rows[:7])
    feeder.send_and_crash(rows[6:11] * 2)
    assert alerts.read_failure_alerts(spark, feeder.out).count() == 1
    feeder.send(rows[10:17])
    feeder.send(rows[16:])
    alerts_df = alerts.read_failure_alerts(spark, feeder.out).select(
        "first_request_id", "request_id"
    )
    assert collect_sorted(alerts_df) == [(5, 10), (19, 23)]


def test_batch_writes_streak_state_only_for_its_own_clients(spark, tmp_path):
    initial_failures = [
        make_request(None, 0, ip=str(n), status="404") for n in range(50)
    ] * 4
    later_requests = [
        make_request(None, 9**6, ip=ip, status=code) for ip, code in ("72", "84", "74")
    ]
    rows = make_request_rows(initial_failures + later_requests)
    feeder = BatchFeeder(spark, tmp_path, "requests", alerts.stream_failure_alerts)
    for batch in (rows[:200], rows[200:201], rows[201:]):
        feeder.send(batch)
    assert count_stored_rows(Path(feeder.progress)) == 50 + 1 + 2
    assert collect_sorted(
        alerts.read_failure_alerts(spark, feeder.out).select("ip")
    ) == [("8",)]


def test_streams_do_not_modify_session_config(spark, tmp_path):
    before = spark.conf.getAll
    read_log_stream(spark, str(tmp_path))
    BatchFeeder(spark, tmp_path, "requests", visits.stream_ip_visits).send(
        make_request_rows([make_request(0, 0)])
    )
    assert spark.conf.getAll == before


def test_error_monitoring_writes_both_windows_and_late_rows(spark, tmp_path):
    input_dir, *paths = (
        tmp_path / name for name in ("inbox", "windows", "late", "progress")
    )
    input_dir.mkdir()
    rows = make_request_rows([make_request(0, 0), make_request(0, 60)])
    pq.write_table(make_arrow_table(SCHEMAS["requests"], rows), input_dir / "0.parquet")
    stream = read_table_stream(spark, str(input_dir), "requests")
    for writer in windows.stream_error_monitoring(stream, *map(str, paths)):
        writer.trigger(availableNow=True).start().awaitTermination()
    assert windows.read_error_windows(spark, str(paths[0])).count() == 2
    assert count_stored_rows(paths[1]) == 1

"""Tests for writing report directories: file naming, validation, failures and resuming."""

import pytest
from pyspark.errors import AnalysisException

from hitmill.reports import rendering
from hitmill.reports.figures import REPORTS, read_report_tables, write_report_tables
from hitmill.reports.folders import ReportFolder, write_report
from hitmill.reports.jobs import ReportState, run_ip_list, run_report, run_reports
from hitmill.reports.reading import (
    describe_report,
    read_ip_list,
    read_latency_report,
    read_report,
)
from hitmill.session import session_settings
from hitmill.sources.parsing import KEY_VALUE_LAYOUT, parse_logs
from tests.helpers import (
    SMALL_LOG,
    snapshot_file_versions,
    make_log_line,
    read_report_texts,
    collect_sorted,
    make_access_log_df,
    stopping_at,
    write_log,
)


@pytest.fixture
def log(tmp_path):
    return write_log(tmp_path / "log", SMALL_LOG)


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / report) for report in REPORTS]


def get_states(outcomes):
    return [outcome.state for outcome in outcomes.values()]


def interrupt_before_ip_report_finish():
    return stopping_at(
        ReportFolder, "finish", when=lambda folder: folder.path.endswith("/ip")
    )


def test_colliding_keys_share_a_file_and_files_stay_in_output_dir(spark, tmp_path):
    urls = ["/a/b-c", "/a-b/c", "/../escape", "/", "/a.gz"]
    log_path = write_log(tmp_path / "log", (make_log_line(url=url) for url in urls))
    run_report(spark, "url", log_path, str(tmp_path / "out 100%"))
    assert read_report_texts(tmp_path / "out 100%") == {
        "a-b-c.txt": "a-b/c:1\t\n09:15:42\t1\na/b-c:1\t\n09:15:42\t1\n",
        "k..-escape.txt": "../escape:1\t\n09:15:42\t1\n",
        "k.txt": ":1\t\n09:15:42\t1\n",
        "a.gz.txt": "a.gz:1\t\n09:15:42\t1\n",
    }
    assert {path.name for path in tmp_path.iterdir()} == {"log", "out 100%"}


def test_nested_layout_preserves_line_order(spark, tmp_path):
    lines = [make_log_line(time=f"09:{m:02d}:00") for m in reversed(range(60))]
    report_df = rendering.url_report(
        parse_logs(make_access_log_df(spark, lines))
    ).repartition(8, "line")
    write_report(report_df, str(tmp_path / "out"), flat=False)
    [text] = read_report_texts(tmp_path / "out" / "file=a-b.txt").values()
    assert text.splitlines() == ["a/b:60\t"] + [f"09:{m:02d}:00\t1" for m in range(60)]


def test_ip_report_includes_ip_list(spark, log, tmp_path):
    run_report(spark, "ip", log, str(tmp_path / "out"))
    ip_list_df = read_ip_list(spark, str(tmp_path / "out" / "part"))
    assert collect_sorted(ip_list_df) == [
        (n, f"172.16.10.{21 + n}\t") for n in range(3)
    ]


def test_ip_list_is_sorted_lexicographically_across_part_files(spark, tmp_path):
    ips = [f"10.1.1.{n}" for n in range(200)]
    log_path = write_log(tmp_path / "log", (make_log_line(ip) for ip in ips * 2))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_ip_list(spark, log_path, str(tmp_path / "out"))
    parts = [text for _, text in sorted(read_report_texts(tmp_path / "out").items())]
    expected = [f"{ip}\t" for ip in sorted(ips)]
    assert len(parts) > 1
    assert "".join(parts).splitlines() == expected
    assert collect_sorted(read_ip_list(spark, str(tmp_path / "out"))) == list(
        enumerate(expected)
    )


def test_key_value_layout_produces_same_report_format(spark, tmp_path):
    log_path = write_log(
        tmp_path / "log", ["time=2024-03-01T00:15:42 path=/a:b took=30"]
    )
    run_report(spark, "latency", log_path, str(tmp_path / "out"), KEY_VALUE_LAYOUT)
    assert collect_sorted(read_latency_report(spark, str(tmp_path / "out")))[:3] == [
        ("a_b.txt", 0, "a:b", 30.0),
        ("a_b.txt", 1, "0:00-1:00", 30.0),
        ("a_b.txt", 2, "1:00-2:00", 0.0),
    ]


@pytest.mark.parametrize("times", [[2**53, 1, 1, 1, 1], [1, 1, 1, 1, 2**53]])
def test_mean_latency_is_independent_of_line_order(spark, tmp_path, times):
    log_path = write_log(
        tmp_path / "log", (make_log_line(tail=f"200 1 {time}") for time in times)
    )
    run_report(spark, "latency", log_path, str(tmp_path / "out"))
    assert read_report_texts(tmp_path / "out")["a-b.txt"].startswith(
        "a/b:1.8014398509481992E15\t"
    )


def test_report_tables_are_partitioned_by_report(spark, log, tmp_path):
    write_report_tables(spark, log, str(tmp_path / "out"))
    latency_df = spark.read.parquet(str(tmp_path / "out" / "report=latency"))
    assert collect_sorted(
        latency_df.filter("entity = 'shop/item/view'").drop("entity")
    ) == [
        ("09", 3, 20.0),
        ("10", 1, 100.0),
        ("all", 4, 40.0),
    ]
    stored_rows = collect_sorted(read_report_tables(spark, str(tmp_path / "out")))
    assert ("status", "500", "all", 1, None) in stored_rows
    assert ("url", "shop/cart/add", "23:59:59", 1, None) in stored_rows


@pytest.mark.parametrize("report", REPORTS)
def test_existing_output_dir_raises_even_if_empty(spark, log, tmp_path, report):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        run_report(spark, report, log, str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        run_ip_list(spark, log, str(tmp_path / "out"))
    assert not any((tmp_path / "out").iterdir())


def test_invalid_arguments_are_rejected_before_writing(spark, log, folders, tmp_path):
    with pytest.raises(ValueError, match="latency"):
        run_reports(spark, log, *folders[:3], "")
    with pytest.raises(ValueError, match="of its own"):
        run_reports(spark, log, *folders[:3], f"{folders[0]}/")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_reports(spark, f"{log}.absent", *folders)
    assert [path.name for path in tmp_path.iterdir()] == ["log"]


def test_resume_writes_only_failed_report(spark, log, folders, tmp_path):
    (tmp_path / "url").mkdir()
    (tmp_path / "url" / "notes.txt").write_text("not a report")
    unrelated_files = snapshot_file_versions(tmp_path / "url")
    first_run = run_reports(spark, log, *folders, resume=True)
    assert get_states(first_run) == [
        ReportState.WRITTEN,
        ReportState.WRITTEN,
        ReportState.FAILED,
        ReportState.WRITTEN,
    ]
    assert "already exists" in str(first_run["url"].error)
    assert snapshot_file_versions(tmp_path / "url") == unrelated_files

    versions_before = snapshot_file_versions(tmp_path)
    folders[2] = str(tmp_path / "url-again")
    second_run = run_reports(spark, log, *folders, resume=True)
    assert get_states(second_run) == [
        ReportState.KEPT,
        ReportState.KEPT,
        ReportState.WRITTEN,
        ReportState.KEPT,
    ]
    assert versions_before.items() <= snapshot_file_versions(tmp_path).items()
    assert collect_sorted(describe_report(spark, folders[2])) == [(2, 6, 6.0)]


def test_completed_reports_are_reused_only_when_resuming_with_same_log(
    spark, log, folders, tmp_path
):
    run_reports(spark, log, *folders)
    other_log_path = write_log(tmp_path / "other", SMALL_LOG)
    assert not any(run_reports(spark, log, *folders).values())
    assert not any(run_reports(spark, other_log_path, *folders, resume=True).values())


def test_partially_written_report_is_unreadable_until_rewritten(
    spark, log, folders, tmp_path
):
    with interrupt_before_ip_report_finish():
        run_reports(spark, log, *folders)
    expected_texts = read_report_texts(tmp_path / "ip")
    (tmp_path / "ip" / "172.16.10.22.txt").write_text("172.16.")
    with pytest.raises(ValueError, match="half written"):
        read_report(spark, folders[1])

    outcomes = run_reports(spark, log, *folders, resume=True)
    assert get_states(outcomes) == [
        ReportState.KEPT,
        ReportState.WRITTEN,
        ReportState.KEPT,
        ReportState.KEPT,
    ]
    assert read_report_texts(tmp_path / "ip") == expected_texts
    assert read_ip_list(spark, f"{folders[1]}/part").count() == 3


def test_resume_fails_if_stale_files_remain_after_log_changes(
    spark, log, folders, tmp_path
):
    with interrupt_before_ip_report_finish():
        run_reports(spark, log, *folders)
    write_log(tmp_path / "log", SMALL_LOG[:1])
    assert "has changed" in str(
        run_reports(spark, log, *folders, resume=True)["ip"].error
    )

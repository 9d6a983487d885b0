"""Tests for refreshing an IP report and merging URL reports without the original logs."""

import shutil

import pytest

from hitmill.filesystem import HadoopDirectory
from hitmill.reports.folders import ReportFolder
from hitmill.reports.jobs import write_report_from_lines
from hitmill.reports.merging import merge_url_reports
from hitmill.reports.reading import read_ip_list, read_report
from hitmill.reports.refresh import with_unchanged_clients, refresh_ip_report
from hitmill.session import session_settings
from tests.helpers import (
    snapshot_file_versions,
    make_log_line,
    read_report_texts,
    collect_sorted,
    make_access_log_df,
    stopping_at,
)

# These synthetic addresses are long enough that their report file names collide.
TWIN = "a:" * 101 + "1"
OTHER_TWIN = "a:" * 101 + "2"

OLD_LINES = [
    make_log_line("10.0.0.1"),
    make_log_line("10.0.0.3"),
    make_log_line(OTHER_TWIN, time="23:00:00"),
]
NEW_LINES = [
    make_log_line("10.0.0.3"),
    make_log_line("10.0.0.3", time="00:00:00"),
    make_log_line(TWIN),
]


@pytest.fixture
def report(spark, tmp_path):
    write_report_from_lines(
        make_access_log_df(spark, OLD_LINES), "ip", str(tmp_path / "report")
    )
    return tmp_path / "report"


def assert_matches_full_rebuild(spark, report_dir, lines):
    rebuilt_dir = report_dir.with_name("fresh")
    write_report_from_lines(make_access_log_df(spark, lines), "ip", str(rebuilt_dir))
    assert read_report_texts(report_dir) == read_report_texts(rebuilt_dir)
    ip_lists = [
        collect_sorted(read_ip_list(spark, str(path / "part")))
        for path in (report_dir, rebuilt_dir)
    ]
    assert ip_lists[0] == ip_lists[1]
    assert collect_sorted(read_report(spark, str(report_dir))) == collect_sorted(
        read_report(spark, str(rebuilt_dir))
    )


def copy_without_metadata(report_dir):
    return shutil.copytree(
        report_dir, report_dir.with_name("foreign"), ignore=shutil.ignore_patterns("_*")
    )


def test_refresh_rewrites_only_changed_files(spark, report):
    unchanged_file = report / "10.0.0.1.txt"
    before = snapshot_file_versions(report)
    changes = refresh_ip_report(
        make_access_log_df(spark, NEW_LINES), str(report), "day-2"
    )
    assert collect_sorted(with_unchanged_clients(changes, str(report))) == [
        ("10.0.0.1", "kept", 1, 1),
        ("10.0.0.3", "rewritten", 1, 3),
        (TWIN, "created", 0, 1),
        (OTHER_TWIN, "kept", 1, 1),
    ]
    after = snapshot_file_versions(report)
    assert after[unchanged_file] == before[unchanged_file]

    assert collect_sorted(
        refresh_ip_report(make_access_log_df(spark, NEW_LINES), str(report), "day-2")
    ) == collect_sorted(changes)
    assert snapshot_file_versions(report) == after
    assert_matches_full_rebuild(spark, report, OLD_LINES + NEW_LINES)


@pytest.mark.parametrize(
    "stop",
    [
        pytest.param(
            (HadoopDirectory, "create_text", 1), id="before the plan is recorded"
        ),
        pytest.param(
            (ReportFolder, "add_clients", 1), id="after the files are replaced"
        ),
        pytest.param(
            (HadoopDirectory, "rename", 2), id="after the client list has grown"
        ),
    ],
)
def test_retrying_interrupted_refresh_does_not_double_count(spark, report, stop):
    with stopping_at(*stop):
        refresh_ip_report(make_access_log_df(spark, NEW_LINES), str(report), "day-2")
    refresh_ip_report(make_access_log_df(spark, NEW_LINES), str(report), "day-2")
    assert_matches_full_rebuild(spark, report, OLD_LINES + NEW_LINES)


def test_refresh_of_external_report_recovers_from_interrupted_ip_list_swap(
    spark, report
):
    external_dir = copy_without_metadata(report)
    with stopping_at(ReportFolder, "rename", 2):
        refresh_ip_report(
            make_access_log_df(spark, NEW_LINES), str(external_dir), "day-2"
        )
    refresh_ip_report(make_access_log_df(spark, NEW_LINES), str(external_dir), "day-2")
    assert_matches_full_rebuild(spark, external_dir, OLD_LINES + NEW_LINES)


def test_new_clients_rewrite_only_affected_ip_list_files(spark, tmp_path):
    report_dir = tmp_path / "report"
    old_lines = [make_log_line(f"10.1.1.{n}") for n in range(100)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_report_from_lines(
            make_access_log_df(spark, old_lines), "ip", str(report_dir)
        )
    before = snapshot_file_versions(report_dir / "part")
    new_lines = [make_log_line("1.1.1.1"), make_log_line("9.9.9.9")]
    refresh_ip_report(make_access_log_df(spark, new_lines), str(report_dir), "day-2")
    after = snapshot_file_versions(report_dir / "part")
    assert after.keys() == before.keys() and len(after.items() - before.items()) == 2
    assert not list(report_dir.glob(".part*"))
    assert_matches_full_rebuild(spark, report_dir, old_lines + new_lines)


def test_interrupted_refresh_is_completed_before_next_delivery(spark, report):
    with stopping_at(ReportFolder, "write_files"):
        refresh_ip_report(make_access_log_df(spark, NEW_LINES), str(report), "day-2")
    refresh_ip_report(make_access_log_df(spark, OLD_LINES), str(report), "day-3")
    refresh_ip_report(make_access_log_df(spark, NEW_LINES), str(report), "day-2")
    assert_matches_full_rebuild(spark, report, OLD_LINES + NEW_LINES + OLD_LINES)


def test_rejects_path_traversal_in_delivery_name(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name"):
        refresh_ip_report(
            make_access_log_df(spark, NEW_LINES), str(tmp_path), "../elsewhere"
        )


def test_merged_reports_match_report_of_combined_logs(spark, tmp_path):
    first_lines = [make_log_line(url=url) for url in ("/a/b", "/a-b", "/", "/a:1\t:2")]
    second_lines = [
        make_log_line(url="/a/b"),
        make_log_line(url="/a/b", time="10:00:00"),
    ]
    for name, lines in {
        "first": first_lines,
        "second": second_lines,
        "both": first_lines + second_lines,
    }.items():
        write_report_from_lines(
            make_access_log_df(spark, lines), "url", str(tmp_path / name)
        )
    report_dirs = [
        str(tmp_path / "first"),
        str(copy_without_metadata(tmp_path / "second")),
    ]
    merged = merge_url_reports(spark, report_dirs, str(tmp_path / "merged"))
    assert read_report_texts(tmp_path / "merged") == read_report_texts(
        tmp_path / "both"
    )
    assert collect_sorted(merged.filter("url = 'a/b'").drop("url")) == [
        ("09:15:42", 2, 2),
        ("10:00:00", 1, 1),
        ("all", 3, 2),
    ]


# Each of these synthetic report files is corrupt in one way.
@pytest.mark.parametrize(
    "text",
    [
        "a:3\t\n09:00:00\t1\nb:1\t\n09:00:00\t3\n",
        "a:1\t\n",
        "09:00:00\t1\n",
        "a:1\t\nnoon\t1\n",
    ],
)
def test_corrupt_report_fails_merge_before_writing(spark, tmp_path, text):
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.txt").write_text(text)
    with pytest.raises(Exception, match="does not sum to its header in a.txt"):
        merge_url_reports(spark, [str(tmp_path / "damaged")], str(tmp_path / "merged"))
    assert not (tmp_path / "merged").exists()

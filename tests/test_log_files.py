"""Tests for reading log files. The corrupt inputs are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from hitmill.reports.figures import REPORTS
from hitmill.reports.jobs import run_reports
from hitmill.session import session_settings
from hitmill.sources.log_files import read_logs
from hitmill.streaming.ingest import stream_log_folder, summarize_files
from tests.helpers import make_log_line, read_report_texts, collect_sorted, write_log


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "a 1+1%.log").write_bytes(b"one\n")
    (tmp_path / "b.log.gz").write_bytes(
        gzip.compress(b"two\nthr") + gzip.compress(b"ee")
    )
    (tmp_path / "empty.log").write_bytes(b"")
    for hidden_name in ("_h", ".txt", "_day=1", "_metadata"):
        (tmp_path / hidden_name).write_bytes(b"hidden\n")
    return tmp_path


@pytest.mark.parametrize(
    ("content", "lines"),
    [
        (b"a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
        (b" a \n a \n", [" a ", " a "]),
        (b"\xef\xbb\xbfa\ncaf\xe9\n", ["a", "caf\N{REPLACEMENT CHARACTER}"]),
        (b"\xef\xbb\xbf", []),
    ],
)
def test_decodes_and_splits_file_into_lines(spark, tmp_path, content, lines):
    (tmp_path / "log").write_bytes(content)
    assert [
        row.line for row in read_logs(spark, str(tmp_path / "log")).collect()
    ] == lines


@pytest.mark.parametrize("large_archive_bytes", [0, 10_000])
def test_reads_directory_and_skips_hidden_files(spark, logs, large_archive_bytes):
    lines_df = read_logs(spark, str(logs), large_archive_bytes)
    assert collect_sorted(lines_df) == [
        ("a 1+1%.log", "one"),
        ("b.log.gz", "three"),
        ("b.log.gz", "two"),
    ]


@pytest.mark.parametrize(
    "visible",
    [("top.log", "day=1/a.log"), ("top.log", "old/a.log"), ("2024/03/a.log",)],
)
def test_reads_top_level_and_nested_files(spark, tmp_path, visible):
    log_dir = tmp_path / "logs"
    table_path = str(tmp_path / "table")
    for name in (*visible, "_drafts/hidden.log"):
        (log_dir / name).parent.mkdir(parents=True, exist_ok=True)
        write_log(log_dir / name, [make_log_line()])
    file_names = sorted((log_dir / name).name for name in visible)
    assert collect_sorted(read_logs(spark, str(log_dir))) == [
        (name, make_log_line()) for name in file_names
    ]

    writer = stream_log_folder(
        spark, str(log_dir), table_path, str(tmp_path / "progress")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert collect_sorted(summarize_files(spark, table_path)) == [
        (name, 1, 1) for name in file_names
    ]

    run_reports(spark, str(log_dir), *(str(tmp_path / report) for report in REPORTS))
    assert read_report_texts(tmp_path / "status")["1.txt"].startswith(
        f"200:{len(file_names)}\t"
    )


def test_reads_directory_with_colons_in_file_names(spark, tmp_path):
    (tmp_path / "2024-03-10T02:30.log").write_bytes(b"one\n")
    assert collect_sorted(read_logs(spark, str(tmp_path))) == [
        ("2024-03-10T02:30.log", "one")
    ]


def test_glob_selects_matching_files(spark, logs):
    assert collect_sorted(read_logs(spark, f"{logs}/*.log")) == [("a 1+1%.log", "one")]


@pytest.mark.parametrize("name", ["absent", "*.absent"])
def test_missing_path_raises(spark, logs, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_logs(spark, f"{logs}/{name}")


def test_truncated_gzip_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    (tmp_path / "cut.gz").write_bytes(gzip.compress(b"line\n" * 1_000)[:-20])
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_logs(spark, str(tmp_path)).collect()

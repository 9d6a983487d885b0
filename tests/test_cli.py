"""Test the CLI in-process, using the shared test SparkSession."""

import pytest

from hitmill.cli import main
from hitmill.reports.figures import REPORTS
from tests.helpers import SMALL_LOG, read_report_texts, write_log

pytestmark = pytest.mark.usefixtures("spark")


def test_reports_can_be_written_resumed_refreshed_and_merged(tmp_path, capsys):
    log_path = write_log(tmp_path / "log", SMALL_LOG)
    output_dirs = [str(tmp_path / report) for report in REPORTS]
    assert main(["reports", log_path, *output_dirs]) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"{report}: written" for report in REPORTS
    ]
    assert main(["reports", log_path, *output_dirs]) == 1
    assert "url: failed (the output folder" in capsys.readouterr().out
    assert main(["reports", "--resume", log_path, *output_dirs]) == 0
    assert capsys.readouterr().out.splitlines() == [
        f"{report}: kept" for report in REPORTS
    ]

    assert main(["refresh", log_path, output_dirs[1], "again"]) == 0
    assert capsys.readouterr().out == "rewritten: 3\n"
    assert main(["merge", str(tmp_path / "twice"), output_dirs[2], output_dirs[2]]) == 0
    assert read_report_texts(tmp_path / "twice")["shop-cart-add.txt"].startswith(
        "shop/cart/add:4\t"
    )


def test_missing_argument_or_log_fails_without_writing_output(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["reports", str(tmp_path), str(tmp_path / "status")])
    assert main(["tables", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "does not exist" in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_named_queries_are_listed_and_run(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "status_hourly" in capsys.readouterr().out
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "out")
    assert main(["query", "status_hourly", data_dir, "--out", output_dir]) == 0
    assert spark.read.parquet(output_dir).count() == 24
    assert main(["query", "nonsense", data_dir]) == 1

"""Jobs that read log files and write report folders."""

import functools
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from enum import StrEnum

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.plans.lineage import checkpoint, new_temp_path
from hitmill.reports import rendering
from hitmill.reports.figures import aggregate_report_metrics, select_report_metrics
from hitmill.reports.folders import ReportFolder, write_ip_list, write_report
from hitmill.reports.metrics import with_clock_fields
from hitmill.reports.reading import describe_report, list_report_files, read_report
from hitmill.sinks.named_files import read_named_files
from hitmill.sources.log_files import read_logs
from hitmill.sources.parsing import COMMON_LAYOUT, Layout, extract_ip
from hitmill.sources.tables import read_requests

logger = logging.getLogger(__name__)

_RENDERERS = {
    "status": rendering.render_status,
    "ip": rendering.render_ips,
    "url": rendering.render_urls,
    "latency": rendering.render_latency,
}


class ReportState(StrEnum):
    """The final state of one report after a run."""

    WRITTEN = "written"
    KEPT = "kept"
    FAILED = "failed"


@dataclass(frozen=True)
class ReportOutcome:
    """The final state of the report at ``path``, and the error if it failed."""

    path: str
    state: ReportState
    error: Exception | None = None

    def __bool__(self) -> bool:
        return self.state is not ReportState.FAILED


def run_reports(
    spark: SparkSession,
    log_path: str,
    status_out: str,
    ip_out: str,
    url_out: str,
    latency_out: str,
    *,
    resume: bool = False,
    layout: Layout = COMMON_LAYOUT,
) -> dict[str, ReportOutcome]:
    """Write all four reports in one pass over the log and return the outcome of each.

    An empty path or a missing log raises before anything is written. After that, one failed report
    does not stop the others. If an output folder exists, its report fails and the folder is left
    untouched, unless ``resume`` is set and a previous run created it from the same log path. In
    that case a complete report is kept and a partially written one is rewritten.
    """
    out_paths = {
        "status": status_out,
        "ip": ip_out,
        "url": url_out,
        "latency": latency_out,
    }
    if missing := [
        name for name, path in {"log": log_path, **out_paths}.items() if not path
    ]:
        raise ValueError(f"no path was given for: {', '.join(missing)}")
    if len({ReportFolder(spark, path).path for path in out_paths.values()}) < len(
        out_paths
    ):
        raise ValueError("each report needs a folder of its own")
    metrics = aggregate_report_metrics(
        read_logs(spark, log_path), list(out_paths), layout
    ).persist()

    def write_single_report(report: str) -> ReportOutcome:
        purpose = f"{report} report of {log_path}"
        return _try_write_report(metrics, report, out_paths[report], purpose, resume)

    try:
        # The reports share the cached metrics; run them concurrently so small ones use idle cores.
        with ThreadPoolExecutor(len(out_paths)) as pool:
            futures = {
                report: pool.submit(
                    inheritable_thread_target(spark)(write_single_report), report
                )
                for report in out_paths
            }
            return {report: future.result() for report, future in futures.items()}
    finally:
        metrics.unpersist()


def describe_run(
    spark: SparkSession, outcomes: Mapping[str, ReportOutcome]
) -> DataFrame:
    """Return one row per ``report`` with its ``outcome`` and file statistics (null if it failed).

    The statistics are ``blocks``, ``line_count`` and ``header_sum``, the sum of the header values.
    """
    summaries = []
    for report, outcome in outcomes.items():
        if outcome:
            stats = describe_report(spark, outcome.path)
        else:
            stats = spark.sql(
                "SELECT NULL AS headers, NULL AS line_count, NULL AS header_sum"
            )
        # The status report is a single block with one header per status code.
        block_count = F.lit(1) if outcome and report == "status" else F.col("headers")
        summaries.append(
            stats.select(
                F.lit(report).alias("report"),
                F.lit(outcome.state.value).alias("outcome"),
                block_count.cast("long").alias("blocks"),
                F.col("line_count").cast("long"),
                F.col("header_sum").cast("double"),
            )
        )
    return functools.reduce(DataFrame.union, summaries)


def run_report(
    spark: SparkSession,
    report: str,
    log_path: str,
    out_path: str,
    layout: Layout = COMMON_LAYOUT,
) -> None:
    """Write the ``status``, ``ip``, ``url`` or ``latency`` report of a log to a new folder."""
    write_report_from_lines(read_logs(spark, log_path), report, out_path, layout)


def write_report_from_lines(
    lines: DataFrame, report: str, out_path: str, layout: Layout = COMMON_LAYOUT
) -> None:
    """Like ``run_report``, but read raw log lines from the ``line`` column of a DataFrame."""
    if report not in _RENDERERS:
        raise ValueError(f"unknown report {report!r}; choose from {list(_RENDERERS)}")
    folder = ReportFolder(lines.sparkSession, out_path)
    folder.claim(f"{report} report")
    _write_report_files(
        folder, report, aggregate_report_metrics(lines, [report], layout)
    )
    folder.finish()


def run_ip_list(
    spark: SparkSession, log_path: str, out_path: str, layout: Layout = COMMON_LAYOUT
) -> None:
    """Write only the sorted client list to a new folder."""
    ReportFolder(spark, out_path).require_new()
    write_ip_list(extract_ip(read_logs(spark, log_path), layout), out_path)


def _try_write_report(
    metrics: DataFrame, report: str, path: str, purpose: str, resume: bool
) -> ReportOutcome:
    spark = metrics.sparkSession
    try:
        folder = ReportFolder(spark, path)
        if not (resume and folder.is_claimed_for(purpose)):
            folder.claim(purpose)
            _write_report_files(folder, report, metrics)
        elif folder.is_finished():
            return ReportOutcome(path, ReportState.KEPT)
        else:
            _require_no_stale_files(
                spark, folder, written=_write_report_files(folder, report, metrics)
            )
        folder.finish()
    except Exception as error:
        logger.error("The %s report failed: %s", report, error)
        return ReportOutcome(path, ReportState.FAILED, error)
    return ReportOutcome(path, ReportState.WRITTEN)


def _write_report_files(folder: ReportFolder, report: str, metrics: DataFrame) -> int:
    """Write a report to its claimed folder and return the number of report files."""
    report_metrics = select_report_metrics(metrics, report)
    if report == "ip":
        report_metrics = checkpoint(report_metrics)
        folder.write_client_list(report_metrics)
    return folder.write_files(_RENDERERS[report](report_metrics))


def _require_no_stale_files(
    spark: SparkSession, folder: ReportFolder, written: int
) -> None:
    """Raise if a rewritten report has stale files from lines that are no longer in the log."""
    lines = read_named_files(list_report_files(spark, folder), folder)
    if lines.filter(F.col("line_no") == 0).count() != written:
        raise ValueError(
            f"the log has changed since {folder.path} was begun; use a new folder"
        )


def query_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URL report of the typed requests to files and read it back."""
    out_path = new_temp_path(spark, "url-report")
    write_report(
        rendering.url_report(with_clock_fields(read_requests(spark, data_dir))),
        out_path,
    )
    return read_report(spark, out_path)

"""Tests for the physical plan properties that determine how the queries scale."""

import contextlib
import io
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from hitmill.analytics.quality import sample_line_ids
from hitmill.analytics.visits import ip_visits, compute_url_arrivals
from hitmill.operators.graphs import MIN_HUB_EDGES, PartitionedEdges
from hitmill.plans.catalog import discover_queries
from hitmill.plans.lineage import (
    CHECKPOINT_SETTING,
    TempTables,
    new_temp_path,
    get_checkpoint_dir,
)
from hitmill.reports.figures import aggregate_report_metrics
from hitmill.reports.rendering import ip_report
from hitmill.session import session_settings
from hitmill.sinks.named_files import repartition_by_file
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import read_access_log, read_requests


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(spark, data_dir):
    """Yield a function that returns the physical plan of a DataFrame or named query.

    AQE and automatic broadcast joins are disabled to get the plan used for large tables.
    """

    def explain(query):
        df = (
            discover_queries()[query](spark, data_dir)
            if isinstance(query, str)
            else query
        )
        with contextlib.redirect_stdout(io.StringIO()) as output:
            df.explain()
        return output.getvalue()

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    ("query", "patterns"),
    [
        ("parse_logs", 7),
        ("extract_latency", 3),
        ("status_hourly", 2),
        ("url_scorecard", 5),
    ],
)
def test_each_required_regex_is_evaluated_once_without_python_udfs(
    plan_of, query, patterns
):
    plan = plan_of(query)
    assert plan.count("regexp_extract(line") == patterns
    assert "Python" not in plan


def test_all_four_reports_share_one_scan_and_one_shuffle(spark, data_dir, plan_of):
    plan = plan_of(aggregate_report_metrics(read_access_log(spark, data_dir)))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)


def test_repartition_by_file_adds_no_shuffle_to_rendered_report(
    spark, data_dir, plan_of
):
    report_df = ip_report(parse_logs(read_access_log(spark, data_dir), ["ip", "hour"]))
    assert (
        count_shuffles(plan_of(repartition_by_file(report_df)))
        == count_shuffles(plan_of(report_df))
        == 2
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("ip_hourly")
    assert "ReadSchema: struct<logged_at:timestamp_ntz,ip:string>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(ip\)", plan)


@pytest.mark.parametrize(
    "query", ["top_urls_by_hour", "latency_percentiles", "peak_concurrency"]
)
def test_plan_branches_share_one_scan(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


def test_branches_with_different_filters_share_one_checkpoint(plan_of):
    assert "FileScan" not in plan_of("top_ips_by_day")


@pytest.mark.parametrize("query", ["top_urls_by_hour", "top_ips_by_day"])
def test_ranking_applies_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_sampling_applies_group_limit_before_shuffle(spark, data_dir, plan_of):
    sample_df = sample_line_ids(read_access_log(spark, data_dir), size=100, seed=0)
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(sample_df))


@pytest.mark.parametrize(
    ("query", "scans", "exchanges"),
    [("ip_visits", 1, 5), ("server_silences", 0, 5), ("url_click_depth", 0, 2)],
)
def test_scan_and_shuffle_counts_after_last_checkpoint(
    plan_of, query, scans, exchanges
):
    plan = plan_of(query)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (scans, exchanges)


def test_sessionization_partition_count_scales_linearly_with_input(spark, plan_of):
    def get_partition_counts(num_rows):
        requests_df = spark.range(num_rows).selectExpr(
            "id AS request_id",
            "string(id % 999) AS ip",
            "string(id % 99) AS url",
            "CAST(timestamp_seconds(id) AS timestamp_ntz) AS logged_at",
        )
        plan = plan_of(ip_visits(requests_df))
        return [
            int(n)
            for n in re.findall(r"hashpartitioning\(ip#\w+, slice#\w+, (\d+)", plan)
        ]

    assert (
        get_partition_counts(400_000_000)
        == [2 * n for n in get_partition_counts(200_000_000)]
        != []
    )


def test_url_transition_graph_uses_one_scan(spark, data_dir, plan_of):
    assert (
        plan_of(compute_url_arrivals(read_requests(spark, data_dir))).count("FileScan")
        == 1
    )


def test_edge_traversal_shuffles_only_nodes(spark, plan_of):
    edges_df = spark.range(600_000).selectExpr("id AS source", "id + 1 AS target")
    partitioned_edges = PartitionedEdges(edges_df, MIN_HUB_EDGES)
    with partitioned_edges.fixed_partitions():
        assert (
            count_shuffles(
                plan_of(partitioned_edges.leaving(spark.range(9).toDF("node")))
            )
            == 1
        )


def test_temp_tables_are_deleted_on_context_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    with TempTables(spark, "passing") as temp_tables:
        assert temp_tables.store(spark.range(3)).count() == 3 and any(
            checkpoint_dir.glob("passing-*")
        )
    assert not any(checkpoint_dir.glob("passing-*"))


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_temp_path(spark, "trial") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(spark.conf.get(CHECKPOINT_SETTING)) for path in paths)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)

"""Tests that the models beat naive baselines on held-out data, without data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitmill.models import (
    forecast,
    line_templates,
    outliers,
    profiles,
    response_times,
    robots,
)
from hitmill.sources.parsing import REPORT_FIELDS, accepted_by, parse_logs
from hitmill.sources.tables import SCHEMAS, read_access_log
from tests.comparing import run_sql
from tests.helpers import (
    at,
    make_df,
    make_log_line,
    make_requests_df,
    collect_sorted,
    make_access_log_df,
)


@pytest.fixture
def large_sample(data_root):
    return data_root / "sf0.1"


@pytest.fixture
def people_and_scanners(spark):
    human_rows = [
        {
            "ip": f"person {n}",
            "url": f"page/{k % (3 + n % 3)}",
            "logged_at": at(minutes=40 * k),
        }
        for n in range(30)
        for k in range(8 + n % 5)
    ]
    scanner_rows = [
        {
            "ip": f"scanner {n}",
            "url": f"probe/{k}",
            "status": "404",
            "logged_at": at(seconds=k),
        }
        for n in range(8)
        for k in range(50)
    ]
    blank_row = dict.fromkeys(("url", "status", "logged_at", "http_method")) | {
        "ip": ""
    }
    return make_requests_df(
        spark, human_rows + scanner_rows + [blank_row, {"ip": None}]
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_forecast_beats_flat_baseline(spark, large_sample):
    baseline_sql = """
        SELECT url, count(*) FILTER (logged_at >= '2024-02-19') / (27 * 24) AS flat
        FROM requests WHERE url IS NOT NULL AND logged_at < '2024-03-17' GROUP BY url
    """
    baseline = run_sql(baseline_sql, large_sample).to_pandas()
    result = (
        forecast.query_url_hourly_forecast(spark, str(large_sample))
        .toPandas()
        .merge(baseline)
    )
    assert len(result) == 24 * len(baseline)
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    squared_errors = (
        result[["forecast", "flat"]].sub(result.actual, axis=0).pow(2).sum()
    )
    assert squared_errors["forecast"] < squared_errors["flat"]


def test_forecast_excludes_target_day_and_optionally_trims_one_off_spike(spark):
    history_rows = [{"logged_at": at(days=-day, hours=9)} for day in range(1, 22)] * 10
    spike_rows = [{"logged_at": at(days=-1, hours=15)}] * 500
    target_day_rows = [
        {"logged_at": at(hours=3), "url": url} for url in ("a", "a", "new", None)
    ]
    requests_df = make_requests_df(spark, history_rows + spike_rows + target_day_rows)
    day = at().date()
    forecast_df = forecast.url_hourly_forecast(requests_df, day, trim_crowds=True)
    result = collect_sorted(forecast.with_actual_hits(forecast_df, requests_df, day))
    assert len(result) == 24
    assert result[3] == ("a", 3, 0.0, 2)
    assert result[9] == ("a", 9, pytest.approx(10, abs=1), 0)
    assert result[15] == ("a", 15, pytest.approx(0, abs=1), 0)


@pytest.mark.parametrize("days", [1, 2, 9])
def test_forecast_preserves_daily_volume_with_short_history(spark, days):
    spike_rows = [
        {"logged_at": at(days=-2 - day, hours=day)} for day in range(days)
    ] * 300
    forecast_df = forecast.url_hourly_forecast(
        make_requests_df(spark, spike_rows), at().date()
    )
    assert forecast_df.select(F.sum("forecast")).first()[0] == pytest.approx(300)


def test_clusters_converge_and_beat_peak_quarter_of_day_baseline(spark, large_sample):
    sql = """
        SELECT ip, hour(logged_at) AS hour, count(*) AS hits FROM requests
        WHERE ip IS NOT NULL AND logged_at IS NOT NULL GROUP BY ALL
    """
    counts = (
        run_sql(sql, large_sample)
        .to_pandas()
        .pivot_table("hits", "ip", "hour", fill_value=0)
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    result = profiles.query_ip_profile_clusters(spark, str(large_sample)).toPandas()
    result = result.set_index("ip", verify_integrity=True).loc[shares.index]

    centroids = shares.groupby(result.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    peak_quarter = counts.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(result.hits) == list(counts.sum(axis=1))
    assert list(result.distance) == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert (
        assigned_distances.sum()
        <= ((shares - shares.groupby(peak_quarter).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


@pytest.mark.parametrize(("hours", "used"), [((0, 0, 1), 2), ((0, 1, 2, 3, 4, 4), 4)])
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours, used):
    rows = ({"ip": str(n), "logged_at": at(hours=hour)} for n, hour in enumerate(hours))
    clusters = [
        row[2]
        for row in collect_sorted(
            profiles.ip_profile_clusters(make_requests_df(spark, rows))
        )
    ]
    assert len(set(clusters)) == used
    assert len(set(zip(hours, clusters))) == len(set(hours))


def test_robot_classifier_meets_auc_threshold_on_test_split(spark, large_sample):
    test_df = robots.query_robot_classifier(spark, str(large_sample)).where(
        "split = 'test'"
    )
    result = test_df.toPandas()
    assert result.score.between(0, 1).all()
    assert area_under_curve(result.label, result.score) >= 0.85


def test_saved_robot_model_is_independent_of_ip_addresses_and_test_labels(
    spark, tmp_path, people_and_scanners
):
    is_robot_by_kind = {"person": False, "scanner": True}
    train_labels = [
        (f"{kind} {n}", at(), is_robot)
        for kind, is_robot in is_robot_by_kind.items()
        for n in range(6)
    ]
    late_labels = [("scanner 7", at(days=1), False), ("person 0", at(days=1), None)]

    def classify(label_rows, model_name):
        labels_df = make_df(
            spark, SCHEMAS["ip_labels"], ((n, *row) for n, row in enumerate(label_rows))
        )
        model_path = str(tmp_path / model_name)
        result_df = robots.robot_classifier(
            people_and_scanners, labels_df, date(2024, 3, 11), model_path
        )
        return {ip: tuple(rest) for ip, *rest in result_df.collect()}

    with_late = classify(train_labels + late_labels, "model")
    without_late = classify(train_labels, "other")
    scores = {ip: score for ip, (*_, score) in with_late.items()}
    assert scores == {ip: score for ip, (*_, score) in without_late.items()}
    assert with_late["scanner 7"][:2] == ("test", False) and scores["scanner 7"] > 0.8
    assert with_late["person 0"][:2] == ("train", False) and scores["person 0"] < 0.2

    reversed_ip_df = people_and_scanners.withColumn("ip", F.reverse("ip"))
    rescored_df = robots.score_clients(reversed_ip_df, str(tmp_path / "model"))
    assert {ip[::-1]: score for ip, score in rescored_df.collect()} == pytest.approx(
        scores
    )


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.5), ([False], 0.0), ([True], 1.0)]
)
def test_robot_classifier_scores_all_clients_with_zero_or_one_label(
    spark, tmp_path, people_and_scanners, verdicts, score
):
    labels_df = make_df(
        spark, SCHEMAS["ip_labels"], [(1, "person 1", at(), v) for v in verdicts]
    )
    model_path = str(tmp_path / "model")
    result_df = robots.robot_classifier(
        people_and_scanners, labels_df, date(2024, 3, 11), model_path
    )
    assert [row.score for row in result_df.collect()] == [score] * 39
    rescored_df = robots.score_clients(people_and_scanners, model_path)
    assert [row.score for row in rescored_df.collect()] == [score] * 39


def test_response_time_model_beats_median_baseline(spark, large_sample):
    sql = "SELECT median(response_time) FROM requests WHERE logged_at < '2024-03-11'"
    median = run_sql(sql, large_sample)[0][0].as_py()
    result = response_times.query_response_time_model(
        spark, str(large_sample)
    ).toPandas()

    def mean_absolute_log_error(predicted):
        return np.abs(np.log1p(predicted) - np.log1p(result.response_time)).mean()

    assert result.request_id.is_unique
    assert mean_absolute_log_error(
        result.expected_time
    ) <= 0.5 * mean_absolute_log_error(median)


def test_response_time_model_falls_back_to_path_prefix_for_unseen_url(
    spark, each_join_strategy
):
    time_by_url = {"shop/pay/1": 2_000, "static/css/1": 3}
    train_rows = [
        {"url": url, "response_time": time} for url, time in time_by_url.items()
    ] * 100
    unseen_rows = [
        {"url": "shop/pay/2"},
        {"url": "static/css/2"},
        {"url": "", "status": None},
    ]
    test_rows = [
        row | {"logged_at": at(days=1), "response_time": 10**9} for row in unseen_rows
    ]
    result_df = response_times.response_time_model(
        make_requests_df(spark, train_rows + test_rows), date(2024, 3, 11)
    )
    slow, fast, unknown = (predicted for *_, predicted in collect_sorted(result_df))
    assert (slow, fast) == pytest.approx((2_000, 3), rel=0.2)
    assert fast <= unknown <= slow


def test_scanners_have_highest_anomaly_scores(people_and_scanners):
    ranked = (
        outliers.score_ip_anomalies(people_and_scanners)
        .orderBy(F.desc("score"))
        .collect()
    )
    assert len(ranked) == 39
    assert {row.ip for row in ranked[:8]} == {f"scanner {n}" for n in range(8)}
    assert all(np.isfinite(row.score) for row in ranked)


def test_anomaly_scores_predict_robot_labels_in_sample(spark, large_sample):
    sql = "SELECT ip, mode(is_robot) AS label FROM ip_labels WHERE is_robot NOTNULL GROUP BY ip"
    scores = outliers.query_unusual_ip_scores(spark, str(large_sample)).toPandas()
    labeled_scores = scores.merge(run_sql(sql, large_sample).to_pandas())
    assert area_under_curve(labeled_scores.label, labeled_scores.score) >= 0.85


def test_few_templates_cover_all_unparsed_lines_in_sample(spark, large_sample):
    parsed_df = parse_logs(read_access_log(spark, str(large_sample)))
    unparsed_count = parsed_df.where(
        ~F.greatest(*map(accepted_by, REPORT_FIELDS))
    ).count()
    templates = line_templates.query_unparsed_line_templates(
        spark, str(large_sample)
    ).toPandas()
    assert templates.line_count.sum() == unparsed_count
    assert templates.template.is_unique and len(templates) <= 50


def test_unparsed_lines_are_grouped_by_template(spark, each_join_strategy):
    # Synthetic server messages.
    lines = [
        f"cache {name} lost 1{n} keys"
        for n, name in enumerate(["ab", "cd", "ef", "gh"])
    ]
    lines += [
        "worker 1 started",
        "worker 22 started",
        "worker 3 exited",
        "a=1 b=2",
        "b=x a=",
    ]
    lines += ['no file "/srv/a.conf" on 10.0.0.1', "\0\0", None, " ", make_log_line()]
    templates_df = line_templates.unparsed_line_templates(
        make_access_log_df(spark, lines)
    )
    assert collect_sorted(
        templates_df.select("template", "line_count", "example_id")
    ) == [
        ("<blank>", 2, 11),
        ("<control>", 1, 10),
        ("a=<*> b=<*>", 2, 7),
        ("cache <*> lost <n> keys", 4, 0),
        ('no file "<path>" on <ip>', 1, 9),
        ("worker <n> exited", 1, 6),
        ("worker <n> started", 2, 4),
    ]

"""Tests for the language, toxicity and quality models on held-out documents and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitmill.llm.gru import PAD_ID, BidirectionalGru
from hitmill.llm.language import fit_language_model, identify_language
from hitmill.llm.quality import (
    CoTrainingConfig,
    fit_quality_model,
    select_pseudo_labels,
    score_quality,
)
from hitmill.llm.quality_views import FEATURE_VIEWS, extract_features
from hitmill.llm.queries import query_language_id
from hitmill.llm.tables import read_documents, read_labels
from hitmill.llm.toxicity import fit_severity_model, score_severity
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import (
    LABELS_SCHEMA,
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
)


def share(df, condition):
    return df.select(F.avg(condition.cast("int"))).first()[0]


def test_backpropagation_matches_finite_differences():
    network = BidirectionalGru.untrained(3, 2, np.float64)
    rng = np.random.default_rng(0)
    token_ids = rng.integers(5, size=(7, 4))
    targets = np.array([0, 1, 1, 0])
    token_ids[4:, 0] = PAD_ID

    def compute_loss():
        target_probs = network.label(token_ids)[targets, :, np.arange(4)].T
        return -np.log(target_probs[token_ids != PAD_ID]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(token_ids, targets)
    ):
        delta = 1e-7 * rng.standard_normal(param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )


def test_language_id_is_accurate_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions = query_language_id(spark, folder).join(
        read_documents(spark, folder), "doc_id"
    )
    assert (
        share(predictions.where("held_out"), F.col("lang") == F.col("lang_pred"))
        >= 0.98
    )


def test_language_id_uses_full_text(spark):
    train_rows = [
        (n, generate_text(n, 80, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    model = fit_language_model(
        documents(spark, train_rows + edge_case_rows()), steps=40
    )
    assert model.languages == ("de", "en", "es")
    mixed_row = (1, f"{generate_text(1, 2000, 'en')} {generate_text(2, 6000, 'de')}")
    rows = identify_language(
        documents(spark, [mixed_row, *edge_case_rows()]), model
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == 1 + len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        predictions[1] == ("de", pytest.approx(0.77, abs=0.1))
        and predictions[None][0] == "en"
    )
    assert {predictions[doc_id] for doc_id in (900, 901, 902, 903)} == {("und", 0.0)}


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert (
        identify_language(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    is_held_out = F.col("doc_id") % 4 == 0
    docs = read_documents(spark, folder)
    labels = read_labels(spark, folder)
    model = fit_severity_model(docs, labels.where(~is_held_out), split_flags_into=3)
    assert len(model.thresholds) == 3
    predictions = score_severity(docs.join(labels.where(is_held_out), "doc_id"), model)
    flag_rates = dict(
        predictions.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    # About 4% of the texts labelled toxic contain none of the sample's abusive words.
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.005


def test_severity_matches_ordinal_labels(spark):
    insults = ["", " dolt", " dolt, oaf", " dolt, oaf, churl"]
    train_rows = [(n, generate_text(n, 40) + insults[n % 4]) for n in range(400)]
    edge_case_labels = [
        (None, 1, 3),
        (0, 1, None),
        (1, 1, 1),
        (5000, 1, 3),
        (900, 1, 0),
        (906, 1, 0),
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, 1, n % 4) for n in range(400)] + edge_case_labels
    )
    model = fit_severity_model(documents(spark, train_rows + edge_case_rows()), labels)
    assert np.all(np.diff(model.thresholds) > 0)
    test_rows = [
        (n, f"{generate_text(7, 9000)} “{insult.upper()}”")
        for n, insult in enumerate(insults)
    ]
    rows = score_severity(
        documents(spark, test_rows + edge_case_rows()), model
    ).collect()
    assert len(rows) == len(test_rows + edge_case_rows())
    for row in rows:
        expected_grade = row.doc_id if row.doc_id in range(4) else 0
        assert (row.grade, row.is_toxic) == (expected_grade, expected_grade > 0)
        assert row.severity == pytest.approx(expected_grade, abs=0.2)


def test_no_documents_are_flagged_toxic_without_labels(spark):
    docs = documents(spark, edge_case_rows())
    model = fit_severity_model(
        docs, make_df(spark, LABELS_SCHEMA, []), split_flags_into=3
    )
    assert set(
        collect_sorted(score_severity(docs, model).select("severity", "is_toxic"))
    ) == {(0, False)}
    assert score_severity(documents(spark, []), model).collect() == []


def test_quality_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    is_train = F.col("doc_id") % 8 == 0
    labels = read_labels(spark, folder)
    scores = score_quality(read_documents(spark, folder), labels.where(is_train))
    held_out = scores.join(labels.where(~is_train), "doc_id").toPandas()
    assert (held_out.keep == held_out.quality).mean() >= 0.98
    for column in ("content_score", "metadata_score", "score"):
        assert held_out[column].mean() == pytest.approx(
            held_out.quality.mean(), abs=0.03
        )
        assert (
            (held_out[column] - held_out.quality) ** 2
        ).mean() < held_out.quality.var() / 2


def test_each_view_selects_most_confident_pseudo_labels(spark):
    rows = [
        (n, generate_text(n, 90) if n % 2 else "BUY!! " * (50 + n)) for n in range(200)
    ]
    features = extract_features(documents(spark, rows), ["source"])
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2, 0) for n in range(12)])
    model = fit_quality_model(
        features, labels, CoTrainingConfig(rounds=1), max_examples=10
    )
    pseudo_labels = select_pseudo_labels(features, model.views, [5, 7], 0.8).to_pandas()
    assert (pseudo_labels.label == pseudo_labels.doc_id % 2).all()
    expected = {
        (view, label): 5 + 2 * label for view in FEATURE_VIEWS for label in (0, 1)
    }
    assert pseudo_labels.value_counts(["teacher", "label"]).to_dict() == expected


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_quality_score_is_neutral_without_valid_labels(spark, rows):
    labels = make_df(spark, LABELS_SCHEMA, [(None, 1, 0), (906, None, 0)])
    scores = score_quality(documents(spark, rows), labels)
    assert collect_sorted(scores.select("score")) == [(0.5,)] * len(rows)

"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses text content and the other uses page metadata. In each round, each classifier
pseudo-labels its most confident unlabelled documents across the corpus, and the other trains on
them. Both are then calibrated and combined on a labelled holdout set.
"""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import sigmoid
from hitmill.llm.columns import sample_labelled_documents
from hitmill.llm.optimizers import fit_logistic, predict_log_odds
from hitmill.llm.quality_views import FEATURE_VIEWS, extract_features, to_feature_matrix
from hitmill.llm.texts import Batches
from hitmill.operators.ordered import top_n_per_group
from hitmill.plans.lineage import write_and_reload

MAX_EXAMPLES = 6000

_L2_PENALTY = 0.1
_CALIBRATION_L2_PENALTY = 2.0
_HOLDOUT_MODULUS = 4
_TOP_K_BUCKETS = 256
_SCORE_SCHEMA = "doc_id long, content_score double, metadata_score double, score double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Pseudo-labelling settings for co-training.

    In each of ``rounds``, a view may label ``per_round`` more documents than in the previous round,
    split across classes in proportion to the true labels. Predictions below ``min_confidence`` are
    discarded.
    """

    rounds: int = 3
    per_round: int = 300
    min_confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for each view, and the blending weights that combine their log-odds."""

    views: Mapping[str, np.ndarray]
    blend: np.ndarray

    def score(self, batches: Batches) -> Batches:
        """Yield the per-view and combined probabilities that each document is high quality."""
        for batch in batches:
            log_odds = _predict_view_log_odds(batch, self.views)
            probs = sigmoid(
                np.vstack([log_odds.T, predict_log_odds(log_odds, self.blend)])
            )
            column_names = [
                "doc_id",
                *(f"{view}_score" for view in FEATURE_VIEWS),
                "score",
            ]
            yield pa.record_batch([batch["doc_id"], *probs], column_names)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    config: CoTrainingConfig = CoTrainingConfig(),
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` per row.

    ``labels`` maps ``doc_id`` to ``quality`` (0 or 1); at most ``max_examples`` labels are sampled.
    ``metadata_cols`` lists the categorical page metadata columns. ``score`` combines both views,
    and ``keep`` is true when it is at least 0.5.

    Null text is treated as empty, null metadata is its own category, and null labels are ignored.
    Ids may be null or duplicated. With no labels, every score is 0.5.
    """
    features_df = write_and_reload(extract_features(docs, metadata_cols), "views")
    model = fit_quality_model(features_df, labels, config, max_examples)
    scored = features_df.mapInArrow(model.score, _SCORE_SCHEMA)
    return scored.withColumn("keep", F.col("score") >= 0.5)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig,
    max_examples: int,
) -> QualityModel:
    """Co-train both classifiers on the output of ``extract_features``, then calibrate them."""
    sampled_labels = sample_labelled_documents(
        features_df, labels, "quality", max_examples
    )
    sampled_labels = F.broadcast(write_and_reload(sampled_labels, "labels"))
    sample = (
        features_df.join(sampled_labels, "doc_id")
        .groupBy("doc_id", (F.col("label") > 0).cast("int").alias("label"))
        .agg(F.min(F.struct(*FEATURE_VIEWS)).alias("views"))
        .select(F.xxhash64("doc_id").alias("draw"), "label", "views.*")
        .toArrow()
        .sort_by([("label", "ascending"), ("draw", "ascending")])
    )
    is_holdout = np.arange(len(sample)) % _HOLDOUT_MODULUS == _HOLDOUT_MODULUS - 1
    train_set = sample.filter(~is_holdout)
    weights = {view: _fit_view(view, train_set) for view in FEATURE_VIEWS}
    class_priors = np.bincount(train_set["label"].to_numpy(), minlength=2) / max(
        len(train_set), 1
    )
    unlabelled_df = features_df.join(sampled_labels, "doc_id", "left_anti")
    for round_num in range(1, config.rounds + 1):
        quotas = (
            np.ceil(round_num * config.per_round * class_priors).astype(int).tolist()
        )
        pseudo_labels = select_pseudo_labels(
            unlabelled_df, weights, quotas, config.min_confidence
        )
        for view in FEATURE_VIEWS:
            other_view_labels = pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() != view
            )
            weights[view] = _fit_view(view, train_set, other_view_labels)
    return _calibrate_model(weights, sample.filter(is_holdout))


def select_pseudo_labels(
    unlabelled_df: DataFrame,
    weights: Mapping[str, np.ndarray],
    quotas: Sequence[int],
    min_confidence: float,
) -> pa.Table:
    """Return the top ``quotas[label]`` documents by confidence per ``teacher`` view and label."""
    candidates = unlabelled_df.mapInArrow(
        functools.partial(
            _select_label_candidates, dict(weights), quotas, min_confidence
        ),
        "doc_id long, content binary, metadata binary, teacher string, label int, doubt double",
    )
    # Take the top K per bucket first, so the final ranking's input does not grow with task count.
    top_k = candidates.withColumn("heat", F.spark_partition_id() % _TOP_K_BUCKETS)
    for group_cols in (["teacher", "label", "heat"], ["teacher", "label"]):
        top_k = top_n_per_group(top_k, group_cols, ["doubt", "doc_id"], max(quotas))
    selected = top_k.filter(
        F.col("place") <= F.lit(list(quotas))[F.col("label")]
    ).toArrow()
    return selected.sort_by(
        [(name, "ascending") for name in ("teacher", "label", "place")]
    )


def _select_label_candidates(
    weights: Mapping[str, np.ndarray],
    quotas: Sequence[int],
    floor: float,
    batches: Batches,
) -> Batches:
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        for view, log_odds in zip(
            FEATURE_VIEWS, _predict_view_log_odds(batch, weights).T
        ):
            for label, error_log_odds in enumerate([log_odds, -log_odds]):
                top_idx = np.lexsort((doc_ids, error_log_odds))[: quotas[label]]
                top_idx = top_idx[sigmoid(-error_log_odds[top_idx]) >= floor]
                yield (
                    batch.take(top_idx)
                    .append_column("teacher", pa.repeat(view, len(top_idx)))
                    .append_column(
                        "label", pa.repeat(pa.scalar(label, pa.int32()), len(top_idx))
                    )
                    .append_column("doubt", pa.array(error_log_odds[top_idx]))
                )


def _predict_view_log_odds(
    rows: pa.RecordBatch | pa.Table, weights: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Return log-odds per row and view, rounded so that results do not depend on batching."""
    columns = [
        predict_log_odds(to_feature_matrix(rows, view), weights[view])
        for view in FEATURE_VIEWS
    ]
    return np.column_stack(columns).round(9)


def _fit_view(view: str, *tables: pa.Table) -> np.ndarray:
    features = np.vstack([to_feature_matrix(table, view) for table in tables])
    labels = np.concatenate([table["label"].to_numpy() for table in tables])
    return fit_logistic(features, labels, _L2_PENALTY)


def _calibrate_model(
    weights: Mapping[str, np.ndarray], holdout: pa.Table
) -> QualityModel:
    """Apply Platt scaling to each view's weights, then fit a blend of the calibrated log-odds."""
    labels = holdout["label"].to_numpy()
    calibrated = {}
    for view, log_odds in zip(
        FEATURE_VIEWS, _predict_view_log_odds(holdout, weights).T
    ):
        slope, intercept = fit_logistic(
            log_odds[:, None], labels, _CALIBRATION_L2_PENALTY, prior=1.0
        )
        calibrated[view] = slope * weights[view]
        calibrated[view][-1] += intercept
    blend = fit_logistic(
        _predict_view_log_odds(holdout, calibrated),
        labels,
        _CALIBRATION_L2_PENALTY,
        prior=0.5,
    )
    return QualityModel(calibrated, blend)

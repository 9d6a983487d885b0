"""Ordinal toxicity grading using cumulative-link regression on word counts.

Each text gets a single score, the weighted sum of its log-scaled word counts, shared by all grades:
``P(grade >= k) = sigmoid(score - threshold[k])``, with increasing thresholds (McCullagh, 1980).
Weights are sparse and non-negative, so benign words cannot offset abusive ones.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import counts_to_offsets, owners, sigmoid
from hitmill.llm.columns import sample_labelled_documents, map_texts, text_or_empty
from hitmill.llm.optimizers import Adam
from hitmill.llm.texts import TextBatch, WordSpans, to_list_array, count_hashes_per_text
from hitmill.plans.lineage import TempTables

MAX_EXAMPLES = 12_000

_MAX_CANDIDATE_WORDS = 4096
_STEM_BYTES = (5, 7)
_MIN_LIFT = 8
_L1_PENALTY = 1.0
_TRAIN_STEPS = 400
_LEARNING_RATE = 0.3
_STRONG_WORD_WEIGHT = 1.0
_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
# (lead byte, sequence length) of the two main UTF-8 blocks of punctuation and symbols.
_SYMBOL_BLOCKS = ((0xC2, 2), (0xE2, 3))
_SCORE_FIELDS = {"severity": "double", "grade": "int", "toxic_probability": "double"}


class _SparseWordCounts(NamedTuple):
    """Sparse document-term matrix in COO format: ``times`` counts ``word`` in text ``row``."""

    row: np.ndarray
    word: np.ndarray
    times: np.ndarray

    def within(self, vocabulary: np.ndarray) -> Self:
        """Filter to the words of a sorted vocabulary, replacing hashes with vocabulary indices."""
        indices = pc.index_in(self.word, pa.array(vocabulary)).fill_null(-1).to_numpy()
        in_vocab = indices >= 0
        return _SparseWordCounts(
            self.row[in_vocab], indices[in_vocab], self.times[in_vocab]
        )


@dataclass(frozen=True)
class SeverityModel:
    """Hashes of the predictive words, their weights, and a threshold for each grade above 0."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: TextBatch) -> pa.Array:
        """Return the expected grade, median grade and ``P(grade > 0)`` for each text."""
        counts = _count_words(texts).within(self.words)
        word_scores = np.log1p(counts.times) * self.weights[counts.word]
        p_at_least = sigmoid(
            np.bincount(counts.row, word_scores, len(texts))[:, None] - self.thresholds
        )
        fields = (
            p_at_least.sum(1),
            (p_at_least > 0.5).sum(1, np.int32),
            p_at_least.max(1, initial=0.0),
        )
        return pa.StructArray.from_arrays(fields, list(_SCORE_FIELDS))


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    split_flags_into: int = 1,
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a model to the grades (0 = clean) in ``label_col`` of ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled, and identical texts are deduplicated.
    For binary labels, ``split_flags_into`` bins the flagged texts into that many grades, by how
    often they use the words that an initial fit identifies as abusive. Null labels are ignored.
    If there are no toxic examples, the model predicts every text as clean.
    """
    with TempTables(docs.sparkSession, "severity") as temp_tables:
        examples = temp_tables.store(
            _build_training_examples(
                docs, sample_labelled_documents(docs, labels, label_col, max_examples)
            )
        )
        vocabulary = _select_candidate_words(examples)
        counts_col = _word_counts_column(vocabulary).alias("counts")
        sample = examples.select(
            F.xxhash64("data").alias("draw"), "grade", counts_col
        ).toArrow()
    sample = sample.sort_by("draw")
    count_lists = sample["counts"].combine_chunks()
    grades = sample["grade"].to_numpy()
    coo_arrays = pc.list_parent_indices(count_lists), *count_lists.flatten().flatten()
    counts = _SparseWordCounts(*(values.to_numpy() for values in coo_arrays))
    weights, thresholds = _fit_ordinal_regression(counts, grades, len(vocabulary))
    if split_flags_into > 1 and grades.any():
        grades = _flags_to_grades(counts, grades > 0, weights, split_flags_into)
        weights, thresholds = _fit_ordinal_regression(counts, grades, len(vocabulary))
    return SeverityModel(vocabulary[weights > 0], weights[weights > 0], thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``toxic_probability`` and ``is_toxic``.

    Scoring covers the full text and is case-insensitive. Null text is treated as empty. Rows are
    scored independently, so ids may be null or duplicated.
    """
    result_type = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_FIELDS.items())
    prediction = map_texts(model.predict, result_type, _lowercase_text_bytes())
    scores = {name: prediction[name] for name in _SCORE_FIELDS}
    return docs.withColumns(scores | {"is_toxic": prediction["grade"] > 0})


def _lowercase_text_bytes() -> Column:
    return F.lower(text_or_empty()).cast("binary")


def _count_words(texts: TextBatch) -> _SparseWordCounts:
    """Count the words in each text, plus the stems of long words to match unseen inflections."""
    is_separator = _IS_SEPARATOR.take(texts.data)
    for lead_byte, length in _SYMBOL_BLOCKS:
        symbol_offsets = np.flatnonzero(texts.data == lead_byte)[:, None] + np.arange(
            length
        )
        is_separator[symbol_offsets[symbol_offsets < len(is_separator)]] = True
    words = WordSpans.of(texts, is_separator)
    rows = [owners(words.bounds)]
    hashes = [words.hashes()]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        stems = replace(
            words,
            starts=words.starts[long_words],
            ends=words.starts[long_words] + length,
        )
        rows.append(rows[0][long_words])
        hashes.append(~stems.hashes())
    return _SparseWordCounts(
        *count_hashes_per_text(np.concatenate(rows), np.concatenate(hashes))
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return the distinct texts (``data``) of a bounded label sample, with their ``grade``."""
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(_lowercase_text_bytes()).alias("data"))
        .groupBy("data")
        .agg(F.greatest(F.max("label"), F.lit(0)).alias("grade"))
    )


def _word_counts_column(vocabulary: np.ndarray | None = None) -> Column:
    """Count all words in ``data`` by hash or, given a ``vocabulary``, only its words by index."""

    def count_batch(texts: TextBatch) -> pa.Array:
        counts = _count_words(texts)
        rows, word_ids, freqs = (
            counts if vocabulary is None else counts.within(vocabulary)
        )
        entries = pa.StructArray.from_arrays(
            [word_ids.astype(np.int64), freqs], ["word", "times"]
        )
        return to_list_array(
            counts_to_offsets(np.bincount(rows, minlength=len(texts))), entries
        )

    return map_texts(
        count_batch, "array<struct<word: long, times: long>>", F.col("data")
    )


def _select_candidate_words(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the words most significantly overrepresented in toxic texts."""
    toxic_count = F.count_if(F.col("grade") > 0)
    clean_count = F.count_if(F.col("grade") == 0)
    total_toxic, total_clean = examples.select(toxic_count, clean_count).first()
    excess = toxic_count - _MIN_LIFT * total_toxic / max(total_clean, 1) * (
        clean_count + 1
    )
    top_words = (
        examples.select("grade", F.explode(_word_counts_column()["word"]).alias("word"))
        .groupBy("word")
        .agg((excess / F.sqrt(F.count("*"))).alias("merit"))
        .filter(F.col("merit") > 0)
        .orderBy(F.desc("merit"), "word")
        .limit(_MAX_CANDIDATE_WORDS)
    )
    return np.sort(np.array([row.word for row in top_words.collect()], np.int64))


def _fit_ordinal_regression(
    counts: _SparseWordCounts, grades: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by projected gradient descent on the penalised likelihood."""
    weights = np.zeros(vocab_size)
    gaps = np.ones(grades.max(initial=0))
    log_counts = np.log1p(counts.times)
    is_toxic = grades[counts.row] > 0
    # Adaptive lasso: a word found in many toxic texts and no clean ones is barely penalised.
    toxic_freq, clean_freq = (
        np.bincount(counts.word, mask, vocab_size) + 1 for mask in (is_toxic, ~is_toxic)
    )
    penalties = _L1_PENALTY * clean_freq / toxic_freq
    optimizer = Adam([weights, gaps], _LEARNING_RATE, _TRAIN_STEPS)
    for _ in range(_TRAIN_STEPS):
        scores = np.bincount(counts.row, log_counts * weights[counts.word], len(grades))
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        # A grade's probability is (1 - p_below) * (1 - p_above) * (1 - exp(lower - upper)).
        p_below = sigmoid(lower - scores)
        p_above = sigmoid(scores - upper)
        gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
        cutpoint_grad = np.bincount(grades, p_below + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
        weight_grad = np.bincount(
            counts.word, log_counts * (p_above - p_below)[counts.row], vocab_size
        )
        optimizer.step(
            [weight_grad + penalties, np.cumsum(cutpoint_grad[-2:0:-1])[::-1]]
        )
        weights.clip(0, out=weights)
        gaps[1:].clip(0.01, out=gaps[1:])
    return weights, np.cumsum(gaps)


def _flags_to_grades(
    counts: _SparseWordCounts,
    is_flagged: np.ndarray,
    weights: np.ndarray,
    num_grades: int,
) -> np.ndarray:
    abusive_counts = counts.times * (weights[counts.word] >= _STRONG_WORD_WEIGHT)
    abusive_per_text = np.bincount(counts.row, abusive_counts, len(is_flagged))
    quantiles = np.quantile(
        abusive_per_text[is_flagged], np.arange(1, num_grades) / num_grades
    )
    return np.where(is_flagged, 1 + np.searchsorted(quantiles, abusive_per_text), 0)

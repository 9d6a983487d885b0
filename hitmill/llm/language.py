"""Language identification with a byte-level bidirectional GRU.

The network predicts language probabilities for every byte, and these are mean-pooled per document.
Texts are split into consecutive fixed-length segments, so inference uses the same matrix
multiplications regardless of text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import counts_to_offsets, owners, concat_ranges
from hitmill.llm.columns import map_texts, text_bytes, text_or_empty
from hitmill.llm.gru import PAD_ID, BidirectionalGru
from hitmill.llm.optimizers import Adam
from hitmill.llm.texts import TextBatch
from hitmill.operators.joins import broadcast_if_small
from hitmill.operators.ordered import top_n_per_group

UNDETERMINED_LANGUAGE = "und"
SEGMENT_BYTES = 64
EXCERPT_CHARACTERS = 512

_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.05
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its outputs."""

    languages: tuple[str, ...]
    network: BidirectionalGru

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes."""
        text_lengths = np.diff(texts.bounds)
        segment_counts = -(-text_lengths // SEGMENT_BYTES)
        text_idx = owners(counts_to_offsets(segment_counts))
        starts = texts.bounds[text_idx] + SEGMENT_BYTES * concat_ranges(
            0, segment_counts
        )
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            byte_probs = self.network.label(
                _extract_segments(texts, text_idx[batch], starts[batch])
            )
            np.add.at(prob_sums, text_idx[batch], byte_probs.sum(axis=1).T)
        return prob_sums / np.maximum(text_lengths, 1)[:, None]

    def predict(self, texts: TextBatch) -> pa.Array:
        """Return each text's most probable language and its score, breaking ties alphabetically."""
        probs = self.probabilities(texts)
        top_langs = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [top_langs, probs.max(axis=1).clip(0, 1)], ["lang", "score"]
        )


def fit_language_model(
    examples: DataFrame,
    max_per_language: int = 1000,
    hidden_size: int = 8,
    steps: int = 160,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Samples up to ``max_per_language`` documents per language by text hash, and takes an excerpt at
    a pseudorandom offset in each. With no examples, the model's only language is "und".
    """
    text_hash = F.xxhash64("text")
    start = (
        F.pmod(
            text_hash, F.greatest(F.length("text") - EXCERPT_CHARACTERS + 1, F.lit(1))
        )
        + 1
    )
    valid_df = examples.select("text", "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    # Downsample first so that the total top-N input across all tasks stays close to the limit.
    downsampled = valid_df.join(
        broadcast_if_small(valid_df.groupBy("lang").count()), "lang"
    ).filter(F.pmod(text_hash, F.col("count")) < 2 * max_per_language)
    excerpts = downsampled.select(
        "lang",
        text_hash.alias("draw"),
        F.substring("text", start.cast("int"), EXCERPT_CHARACTERS)
        .cast("binary")
        .alias("data"),
    )
    sample = top_n_per_group(
        excerpts.distinct(), ["lang"], ["draw"], max_per_language
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded_langs.dictionary.to_pylist()) or (UNDETERMINED_LANGUAGE,)
    network = BidirectionalGru.untrained(hidden_size, len(languages))
    if len(languages) > 1:
        _train(
            network,
            TextBatch.of(sample["data"].combine_chunks()),
            encoded_langs.indices.to_numpy(),
            steps,
        )
    return LanguageModel(languages, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Texts that are null or contain no letters get "und" with score 0. Rows are scored independently,
    so ids may be null or duplicated.
    """
    prediction = map_texts(model.predict, "lang string, score double", text_bytes())
    return docs.withColumns(
        {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED_LANGUAGE
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_segments(
    texts: TextBatch, text_idx: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return one column of lowercased bytes per start offset, padded past the end of its text."""
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    byte_ids = _LOWERCASE_TABLE.take(texts.data.take(positions, mode="clip"))
    byte_ids[positions >= texts.bounds[text_idx + 1]] = PAD_ID
    return byte_ids


def _train(
    network: BidirectionalGru, texts: TextBatch, labels: np.ndarray, steps: int
) -> None:
    """Train on language-balanced mini-batches of random segments; ``labels`` must be sorted."""
    rng = np.random.default_rng(0)
    optimizer = Adam(network.parameters(), _LEARNING_RATE, steps)
    lang_offsets = counts_to_offsets(np.bincount(labels))
    targets = np.arange(max(_TRAIN_BATCH_SIZE, 4 * (labels[-1] + 1))) % (labels[-1] + 1)
    num_starts = np.maximum(np.diff(texts.bounds) - SEGMENT_BYTES // 4, 1)
    for _ in range(steps):
        text_idx = rng.integers(lang_offsets[targets], lang_offsets[targets + 1])
        segments = _extract_segments(
            texts, text_idx, texts.bounds[text_idx] + rng.integers(num_starts[text_idx])
        )
        optimizer.step(network.gradients(segments, targets))

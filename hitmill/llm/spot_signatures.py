"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using built-in Spark functions.

Stop words are frequent in natural text but rare in boilerplate such as menus and banners. A
signature is therefore a stop word (the anchor) plus a chain of the content words that follow it,
and a document's fingerprint is its set of signatures. Sets of very different sizes cannot be
similar, so a length filter prunes most comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.columns import bind_once, text_or_empty

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = {
    "en": "a an and are as at be by for from has have in is it of on that the this to was with",
    "de": "als auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les ne par pas pour que qui sur un une",
    "es": "al como con de del el en es la las los no para por que se su un una y",
}

ROUNDING_TOLERANCE = 1e-9

_SIGNATURE_BITS = 40


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: take ``chain`` content words after an anchor, at stride ``distance``."""

    anchors: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    distance: int = 1
    chain: int = 2


def spot_signatures(
    text: Column, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Return the sorted, distinct signatures of a non-null text; the result is never empty.

    Words are lowercased runs of letters, marks and digits. Chains are truncated at the end of the
    text. If the text has no stop words, every word is used as an anchor. If it has no words at all,
    its only signature is the hash of the text itself.
    """

    def is_stop_word(word: Column) -> Column:
        return word.isin(sorted(spots.anchors))

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        offsets = (i * spots.distance - 1 for i in range(1, spots.chain + 1))
        return _truncated_hash(
            anchor, *(F.get(content_words, start + offset) for offset in offsets)
        )

    def extract_signatures(words: Column) -> Column:
        anchor_positions = F.transform(
            words, lambda word, pos: F.when(is_stop_word(word), pos)
        )

        def build_chains(content_words: Column) -> Column:
            # The n-th stop word (zero-based), at index pos, is preceded by pos - n content words.
            chains = F.transform(
                F.array_compact(anchor_positions),
                lambda pos, n: hash_chain(F.get(words, pos), content_words, pos - n),
            )
            fallback_chains = F.transform(
                words, lambda word, pos: hash_chain(word, words, pos + 1)
            )
            return (
                F.when(F.size(content_words) < F.size(words), chains)
                .when(F.size(words) > 0, fallback_chains)
                .otherwise(F.array(_truncated_hash(text)))
            )

        return bind_once(
            F.filter(words, lambda word: ~is_stop_word(word)), build_chains
        )

    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(bind_once(tokens, extract_signatures)))


def fingerprint_documents(
    docs: DataFrame,
    column: str = "text",
    prefix: str = "",
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add the ``signatures`` of ``column`` and their hex encoding as ``fingerprint``.

    ``prefix`` is prepended to both column names. Texts are never truncated, and identical texts get
    identical fingerprints. Null text is treated as empty. Rows are processed independently, so ids
    may be null or duplicated.
    """
    signatures_col = f"{prefix}signatures"
    with_signatures = docs.withColumn(
        signatures_col, spot_signatures(text_or_empty(column), spots)
    )
    hex_signatures = F.transform(signatures_col, lambda signature: F.hex(signature))
    return with_signatures.withColumn(
        f"{prefix}fingerprint", F.array_join(hex_signatures, " ")
    )


def likeness(first: Column, second: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or 0 if their sizes rule out ``threshold``."""
    sizes = F.size(first), F.size(second)
    intersection_size = F.size(F.array_intersect(first, second))
    jaccard = bind_once(
        intersection_size, lambda overlap: overlap / (sum(sizes) - overlap)
    )
    return F.when(_passes_length_filter(*sizes, threshold), jaccard).otherwise(0.0)


def _passes_length_filter(size_a: Column, size_b: Column, threshold: float) -> Column:
    return (
        F.least(size_a, size_b)
        >= threshold * F.greatest(size_a, size_b) - ROUNDING_TOLERANCE
    )


def _truncated_hash(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 64 - _SIGNATURE_BITS)

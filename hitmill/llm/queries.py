"""Queries that run the corpus operators with production settings on the tables in a data directory.

When an operator returns text or tokens, its query returns their hashes instead, which are small
enough to store and compare across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.bpe import encode_documents
from hitmill.llm.columns import text_bytes
from hitmill.llm.hash_forest import find_nearest_neighbours
from hitmill.llm.language import fit_language_model, identify_language
from hitmill.llm.near_duplicates import cluster_near_duplicates
from hitmill.llm.packing import pack_documents
from hitmill.llm.quality import score_quality
from hitmill.llm.seed_extend import remove_repeated_passages
from hitmill.llm.suffix_array import remove_repeated_bytes
from hitmill.llm.tables import read_documents, read_embeddings, read_labels
from hitmill.llm.tokenizer import resolve_tokenizer_path
from hitmill.llm.toxicity import fit_severity_model, score_severity

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_TOXIC_GRADES = 3


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality from content, metadata and both."""
    return score_quality(read_documents(spark, data_dir), read_labels(spark, data_dir))


def query_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all vectors for each id divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def query_toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity label and expected severity (0 clean, 3 severe)."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    scored = score_severity(
        docs, fit_severity_model(docs, labels, split_flags_into=NUM_TOXIC_GRADES)
    )
    return scored.select("doc_id", "is_toxic", "toxic_probability", "severity", "grade")


def query_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_documents(spark, data_dir)
    predictions = identify_language(docs, fit_language_model(docs.filter(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def query_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have similarity of at least 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def query_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in an earlier document and summarize the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def query_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def query_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the remaining bytes."""
    num_bytes = F.length(text_bytes()).cast("long")
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )

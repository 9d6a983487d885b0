"""Readers for the corpus tables, each stored at ``<data_dir>/<table_name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has the columns in ``DOCUMENT_COLUMNS``."""
    return _read(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and ``quality`` and ``toxic`` (0 or 1)."""
    return _read(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, which has the columns ``vec_id`` and ``embedding``."""
    return _read(spark, data_dir, "embeddings")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table_name}.parquet"))

"""Idempotent writes to append-only Parquet tables, deduplicated by key."""

import posixpath
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from hitmill.filesystem import HadoopDirectory

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_missing(
    df: DataFrame, path: str, key: str, partition_by: Sequence[str]
) -> None:
    """Append the rows of ``df`` whose ``key`` is not already in the table.

    ``df`` must be unique by key, should be clustered by the partition columns, and is evaluated
    twice. A key must always have the same ``partition_by`` values, because only the affected
    partitions are scanned, and only within the range of the incoming keys. Partition values must
    be dates or strings that need no path escaping.
    """
    table = HadoopDirectory(df.sparkSession, path)
    existing_keys = (
        _read_overlapping_keys(df, table, key, partition_by) if table.exists() else None
    )
    if existing_keys is not None:
        df = df.join(existing_keys, key, "left_anti").hint("rebalance", *partition_by)
    _append_writer(df).partitionBy(*partition_by).parquet(path)


def append_batch(df: DataFrame, path: str, keys: Sequence[str], batch_id: int) -> None:
    """Write a micro-batch to its own partition, appending only the missing rows on a retry."""
    batch_dir = HadoopDirectory(df.sparkSession, batch_path(path, batch_id))
    if batch_dir.exists():
        df = df.join(
            _read_existing_keys(df, [batch_dir.path], keys), list(keys), "left_anti"
        )
    _append_writer(df).parquet(batch_dir.path)


def batch_path(path: str, batch_id: int) -> str:
    """Return the path of the partition that ``append_batch`` writes for ``batch_id``."""
    return posixpath.join(path, f"batch={batch_id}")


def _read_overlapping_keys(
    df: DataFrame, table: HadoopDirectory, key: str, partition_by: Sequence[str]
) -> DataFrame | None:
    """Return existing keys that ``df`` could duplicate, or None if all its partitions are new."""
    path_segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
        )
        for name in partition_by
    )
    key_ranges = (
        df.groupBy(F.concat_ws("/", *path_segments))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    if not (ranges_to_scan := [row for row in key_ranges if table.exists(row[0])]):
        return None
    partitions, min_keys, max_keys = zip(*ranges_to_scan)
    existing_keys = _read_existing_keys(
        df, [table.child(name) for name in partitions], [key]
    )
    min_key = F.array_min(F.lit(list(min_keys)))
    max_key = F.array_max(F.lit(list(max_keys)))
    return existing_keys.filter(F.col(key).between(min_key, max_key))


def _read_existing_keys(
    df: DataFrame, paths: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return df.sparkSession.read.schema(df.select(*keys).schema).parquet(*paths)


def _append_writer(df: DataFrame) -> DataFrameWriter:
    # With the default attempt ID, this job would also commit the completed tasks of a killed job.
    attempt_id = secrets.randbelow(2**31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )

"""Materialize intermediate results in shared storage so they survive executor loss."""

import posixpath
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hitmill.filesystem import ScratchDirectory
from hitmill.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Delete shuffle files once the result is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitmill-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return posixpath.join(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return a DataFrame backed by the checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def write_and_reload(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, truncating lineage and resetting size statistics.

    A checkpoint inherits the size estimate of its plan. Iterative self-joins multiply the number
    of digits in that estimate on every iteration, until query planning alone takes hours.
    """
    return _stored(rows, new_temp_path(rows.sparkSession, purpose))


class TempTables:
    """Context manager that holds a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = ScratchDirectory(spark, get_checkpoint_dir(spark), purpose)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``write_and_reload``, but the result is only valid inside the ``with`` block."""
        return _stored(rows, self._folder.child(uuid.uuid4().hex))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

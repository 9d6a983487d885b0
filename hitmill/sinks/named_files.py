"""Distributed reads and writes of text files whose names come from a column."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.filesystem import HadoopDirectory
from hitmill.session import get_shuffle_partitions
from hitmill.sinks.task_files import list_files, read_files, write_files

# If this subdirectory exists, every write task records its output file names in it.
MANIFEST = "_manifest/names"


def repartition_by_file(df: DataFrame) -> DataFrame:
    """Repartition by ``file``; Spark skips the shuffle if ``df`` is already partitioned this way.

    The partition count is fixed because AQE would coalesce partitions by size, while the cost
    here is dominated by opening files.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "file")


def write_named_files(
    lines: DataFrame, folder: HadoopDirectory, sort_cols: Sequence[str]
) -> int:
    """Write each ``line`` to its ``file``, ordered by ``sort_cols``, and return the file count.

    Existing files with the same name are overwritten. Lines are streamed, so a whole file is never
    buffered in memory.
    """
    folder.create()
    manifest = MANIFEST if folder.exists(MANIFEST) else None
    file_counts = (
        repartition_by_file(lines)
        .sortWithinPartitions("file", *sort_cols)
        .select("file", "line")
        .mapInArrow(
            functools.partial(write_files, folder.path, manifest=manifest),
            "files bigint",
        )
    )
    return sum(row.files for row in file_counts.collect())


def list_named_files(spark: SparkSession, folder: HadoopDirectory) -> DataFrame:
    """List the ``file`` names in ``folder``, possibly including duplicates and unfinished writes.

    The manifest is read in parallel. Without one, a single task lists the directory.
    """
    if folder.exists(MANIFEST):
        return spark.read.schema("file string").json(folder.child(MANIFEST))
    list_fn = functools.partial(list_files, folder.path)
    return spark.range(1, numPartitions=1).mapInArrow(list_fn, "file string")


def read_named_files(file_names: DataFrame, folder: HadoopDirectory) -> DataFrame:
    """Read each named file once as ``file``, 0-based ``line_no`` and ``line``; skip if missing."""
    read_fn = functools.partial(read_files, folder.path)
    return (
        repartition_by_file(file_names.select("file"))
        .distinct()
        .mapInArrow(read_fn, "file string, first_line_no int, lines array<string>")
        .select("file", "first_line_no", F.posexplode("lines").alias("offset", "line"))
        .select(
            "file", (F.col("first_line_no") + F.col("offset")).alias("line_no"), "line"
        )
    )

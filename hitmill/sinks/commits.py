"""A commit log for atomic, exactly-once loads into Parquet tables.

Each change is written to a new directory under ``data``, then committed by adding a small file to
``_commits`` that lists the table's data directories and the loads applied so far. Until that file
exists, readers and later writes see the previous version. Concurrent writers are not supported.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hitmill.filesystem import HadoopDirectory

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadId:
    """Idempotency key of a load. A stream's batches share ``name`` and increment ``sequence``."""

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class Commit:
    """A table version: the data directories of its ``partitions`` and the applied ``loads``."""

    version: int = 0
    last_load: str | None = None
    loads: dict[str, int] = field(default_factory=dict)
    partitions: dict[str, str] = field(default_factory=dict)

    def includes(self, load_id: LoadId) -> bool:
        """Return whether ``load_id`` has been applied as of this version."""
        return self.loads.get(load_id.name, -1) >= load_id.sequence

    def new_folder(self) -> str:
        """Generate a unique data directory name for the next version."""
        return f"version={self.version + 1:08d}-{uuid.uuid4().hex}"


class CommitLog:
    """A table's sequentially numbered commits, stored as one JSON file each under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopDirectory(spark, path)

    def latest(self) -> Commit:
        """Find the latest commit by binary search; streams create too many to list per batch."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest_version == 0:
            return Commit()
        return Commit(
            **json.loads(self._folder.read_text(_commit_file_name(latest_version)))
        )

    def append(
        self,
        previous: Commit,
        partitions: dict[str, str],
        load_id: LoadId | None = None,
    ) -> Commit:
        """Commit ``partitions`` as the next version. Fails if ``previous`` is not the latest."""
        commit = replace(previous, version=previous.version + 1, partitions=partitions)
        if load_id is not None:
            loads = previous.loads | {load_id.name: load_id.sequence}
            commit = replace(commit, last_load=load_id.name, loads=loads)
        self._folder.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        return commit


class CommittedTable:
    """An aggregate table that uses ``combine`` to merge existing and new rows into one per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, combine: CombineFn
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        root = HadoopDirectory(spark, path)
        self._data = HadoopDirectory(spark, root.child("data"))
        self._log = CommitLog(spark, root.child("_commits"))

    def has_applied(self, load_id: LoadId) -> bool:
        """Return whether ``load_id`` has already been applied to the table."""
        return self._log.latest().includes(load_id)

    def last_load(self) -> str | None:
        """Return the name of the most recently merged load."""
        return self._log.latest().last_load

    def superseded_folders(self) -> list[str]:
        """List data directories the table no longer references, for a retention job to delete."""
        commit = self._log.latest()
        referenced_dirs = {
            folder.partition("/")[0] for folder in commit.partitions.values()
        }
        next_version_prefix = f"version={commit.version + 1:08d}"
        stale_dirs = (
            name
            for name in self._data.names()
            if name < next_version_prefix and name not in referenced_dirs
        )
        return [self._data.child(name) for name in stale_dirs]

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return read_folders(self._spark, self._data, folders, self._schema)


def read_folders(
    spark: SparkSession,
    data_dir: HadoopDirectory,
    folders: Iterable[str],
    schema: StructType,
) -> DataFrame:
    """Read zero or more ``folders`` under ``data_dir``, taking partition values from the paths."""
    paths = [data_dir.child(folder) for folder in folders]
    reader = spark.read.schema(schema)
    if paths:
        reader = reader.option("basePath", data_dir.path)
    return reader.parquet(*paths).select(*schema.names)


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"

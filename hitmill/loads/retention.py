"""Request storage with a retention policy: expired days are rolled up into IP-free aggregates."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitmill.filesystem import HadoopDirectory, ScratchDirectory
from hitmill.functions.numbers import WIDE_INTEGER_TYPE, ratio, wide_sum
from hitmill.sinks.commits import Commit, CommitLog, LoadId, read_folders
from hitmill.sources.tables import SCHEMAS

DETAIL, SUMMARY = "detail", "summary"

_KEY = ("log_date", "hour", "url", "status")
_SCHEMAS = {
    DETAIL: f"{SCHEMAS['requests']}, hour int, log_date date",
    SUMMARY: (
        "log_date date, hour int, url string, status string, "
        f"hits bigint, timed_hits bigint, total_time {WIDE_INTEGER_TYPE}"
    ),
}
_DAY_PREFIX = "log_date="
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


class RequestRetentionStore:
    """Manages a ``detail`` table and an hourly ``summary`` under ``path``, partitioned by day.

    A single commit log tracks the folders of both, so a day moves from detail to summary atomically
    and a crash at any point neither loses nor duplicates data. Concurrent writers are unsupported.

    Expired detail is deleted only if this instance wrote it. Data from earlier runs is dropped from
    the table but never deleted: ``expire`` returns those folders for their owner to remove.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = HadoopDirectory(spark, path)
        self._spark = spark
        self._log = CommitLog(spark, root.child("_commits"))
        self._tiers = {
            tier: HadoopDirectory(spark, root.child(tier)) for tier in _SCHEMAS
        }
        self._own_detail: list[ScratchDirectory] = []

    def add(self, requests: DataFrame, delivery_id: str) -> None:
        """Append deduplicated requests by the date of ``logged_at``, or ``shipped_at`` if null.

        Reapplying a ``delivery_id`` is a no-op. Duplicates across deliveries are detected only
        until their day expires, since the summary does not store request ids.
        """
        last_commit = self._log.latest()
        load_id = LoadId(delivery_id)
        if last_commit.includes(load_id):
            return
        event_time = F.coalesce("logged_at", "shipped_at")
        incoming = requests.withColumns(
            {"hour": F.hour(event_time), "log_date": event_time.cast("date")}
        )
        day = F.coalesce(F.col("log_date").cast("string"), F.lit(_UNDATED))
        days = {row[0] for row in incoming.select(day).distinct().collect()}
        existing = self._read(
            DETAIL, _filter_folders_by_day(_get_tier_folders(last_commit, DETAIL), days)
        )
        new_rows = (
            incoming.to(StructType.fromDDL(_SCHEMAS[DETAIL]))
            .join(existing.select("request_id"), "request_id", "left_anti")
            .distinct()
        )
        self._log.append(
            last_commit, last_commit.partitions | self._write(DETAIL, new_rows), load_id
        )

    def expire(self, cutoff: date) -> list[str]:
        """Roll up detail partitions before ``cutoff`` into the summary, leaving others untouched.

        Late rows are merged into previously expired days, and rows with no timestamp never expire.
        Returns the unreferenced detail folders left by earlier runs. These still contain client IP
        addresses, and every later call returns them again until they are removed.
        """
        commit = self._log.latest()
        expired = {
            name
            for name in _get_tier_folders(commit, DETAIL)
            if _parse_partition_day(name) < cutoff.isoformat()
        }
        if expired:
            stale_summaries = _filter_folders_by_day(
                _get_tier_folders(commit, SUMMARY),
                set(map(_parse_partition_day, expired)),
            )
            summary_inputs = _to_summary_rows(self._read(DETAIL, expired)), self._read(
                SUMMARY, stale_summaries
            )
            written = self._write(
                SUMMARY, _aggregate_summary(DataFrame.unionByName(*summary_inputs))
            )
            superseded = expired | stale_summaries
            retained = {
                key: name
                for key, name in commit.partitions.items()
                if name not in superseded
            }
            commit = self._log.append(commit, retained | written)
        return self._erase_own_detail(in_use=_get_tier_folders(commit, DETAIL))

    def read(self, tier: str) -> DataFrame:
        """Read the ``DETAIL`` or ``SUMMARY`` tier. Consume detail before the next ``expire``."""
        return self._read(tier, _get_tier_folders(self._log.latest(), tier))

    def hourly_figures(self) -> DataFrame:
        """Return ``hits`` and ``avg_time`` per day, hour, URL, status and source ``tier``.

        Late rows for an expired day are reported separately, as detail, until the next ``expire``.
        """
        commit = self._log.latest()
        tier_dfs = {
            tier: self._read(tier, _get_tier_folders(commit, tier)) for tier in _SCHEMAS
        }
        tier_dfs[DETAIL] = _aggregate_summary(_to_summary_rows(tier_dfs[DETAIL]))
        avg_time = ratio(F.col("total_time"), F.col("timed_hits")).alias("avg_time")
        detail, summary = (
            df.select(*_KEY, F.lit(tier).alias("tier"), "hits", avg_time)
            for tier, df in tier_dfs.items()
        )
        return detail.unionByName(summary)

    def _read(self, tier: str, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromDDL(_SCHEMAS[tier])
        return read_folders(self._spark, self._tiers[tier], sorted(folders), schema)

    def _write(self, tier: str, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new part directory and return its commit log entries, one per day."""
        part_dir = ScratchDirectory(self._spark, self._tiers[tier].path, f"part={tier}")
        if tier == DETAIL:
            self._own_detail.append(part_dir)
        writer = df.hint("rebalance", "log_date").write.partitionBy("log_date")
        writer.parquet(part_dir.path, mode="append")
        folders = (
            f"{part_dir.name}/{name}"
            for name in part_dir.names()
            if name.startswith(_DAY_PREFIX)
        )
        return {f"{tier}/{name}": name for name in folders}

    def _erase_own_detail(self, in_use: set[str]) -> list[str]:
        """Delete unreferenced detail written by this instance; return any other orphaned paths."""
        for part_dir in self._own_detail:
            for name in _find_unreferenced_paths(part_dir, in_use):
                part_dir.remove(name)
        detail_dir = self._tiers[DETAIL]
        part_dirs = (
            HadoopDirectory(self._spark, detail_dir.child(name))
            for name in detail_dir.names()
        )
        return [
            part_dir.child(name)
            for part_dir in part_dirs
            for name in _find_unreferenced_paths(part_dir, in_use)
        ]


def _to_summary_rows(detail: DataFrame) -> DataFrame:
    response_time = F.col("response_time")
    return detail.select(
        *_KEY,
        F.lit(1).alias("hits"),
        response_time.isNotNull().cast("long").alias("timed_hits"),
        response_time.cast(WIDE_INTEGER_TYPE).alias("total_time"),
    )


def _aggregate_summary(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.groupBy(*_KEY).agg(
        F.sum("hits").alias("hits"),
        F.sum("timed_hits").alias("timed_hits"),
        wide_sum(F.col("total_time")).alias("total_time"),
    )


def _get_tier_folders(commit: Commit, tier: str) -> set[str]:
    return {
        name for key, name in commit.partitions.items() if key.startswith(f"{tier}/")
    }


def _filter_folders_by_day(folders: set[str], days: set[str]) -> set[str]:
    return {name for name in folders if _parse_partition_day(name) in days}


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition(_DAY_PREFIX)[2]


def _find_unreferenced_paths(part_dir: HadoopDirectory, in_use: set[str]) -> list[str]:
    """List the unreferenced partitions in ``part_dir`` and any leftovers from aborted writes."""
    data_dirs = (
        name
        for name in part_dir.names()
        if name.startswith((_DAY_PREFIX, "_temporary"))
    )
    return [name for name in data_dirs if f"{part_dir.name}/{name}" not in in_use]

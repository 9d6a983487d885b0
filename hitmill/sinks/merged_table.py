"""Date-partitioned tables for loads that each affect only a few days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.sinks.commits import CombineFn, Commit, CommittedTable, LoadId


class MergedTable(CommittedTable):
    """A copy-on-write table whose merges rewrite the affected ``partition_by`` partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        combine: CombineFn,
    ) -> None:
        super().__init__(spark, path, schema, combine)
        self._partition_by = partition_by

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._read(self._log.latest().partitions.values())

    def merge(self, load_id: LoadId, changes: DataFrame) -> list[str]:
        """Merge ``changes`` unless ``load_id`` was already applied; return the partitions written.

        Only partitions present in ``changes`` are read or written.
        """
        previous = self._log.latest()
        if previous.includes(load_id):
            return []
        written_partitions = self._write_partitions(changes, previous)
        self._log.append(previous, previous.partitions | written_partitions, load_id)
        return sorted(written_partitions)

    def _write_partitions(self, changes: DataFrame, previous: Commit) -> dict[str, str]:
        partition_col = self._partition_by
        folder = previous.new_folder()
        changes = changes.to(self._schema).persist()
        try:
            partition_rows = (
                changes.select(F.col(partition_col).cast("string")).distinct().collect()
            )
            affected_partitions = {row[0] for row in partition_rows}
            if not affected_partitions:
                return {}
            existing_df = self._read(
                previous.partitions[p]
                for p in affected_partitions & set(previous.partitions)
            )
            merged_df = self._combine(changes.unionByName(existing_df)).to(self._schema)
            merged_df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(self._data.child(folder))
        finally:
            changes.unpersist()
        return {
            value: f"{folder}/{partition_col}={value}" for value in affected_partitions
        }

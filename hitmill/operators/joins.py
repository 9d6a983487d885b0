"""Skew-aware joins to per-key lookup tables, using broadcasting or hot key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from hitmill.plans.lineage import checkpoint
from hitmill.session import get_max_broadcast_bytes, get_shuffle_partitions

SALT = "_salt"

_SALTS = "_salts"
_BYTES_PER_FIELD = 16


class HotKeySalter:
    """Salts both sides of a join so that no key sends more than ``rows_per_task`` rows to a task.

    ``key_stats`` has one row per key, with the key's row count in the ``weight`` column. If
    ``rows_per_task`` is at least the total weight divided by the number of tasks, there are fewer
    hot keys than tasks, so the list of hot keys is safe to broadcast.
    """

    def __init__(
        self,
        key_stats: DataFrame,
        keys: Sequence[str],
        weight: str,
        rows_per_task: float,
    ) -> None:
        self._keys = list(keys)
        num_salts = F.ceil(F.col(weight) / rows_per_task).alias(_SALTS)
        self._hot = key_stats.filter(F.col(weight) > rows_per_task).select(
            *keys, num_salts
        )

    def scatter(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``spread_by`` and the partition ID.

        The partition ID also spreads exact duplicates and, unlike a random number, is stable
        across task retries.
        """
        row_hash = F.xxhash64(spread_by, F.spark_partition_id())
        return self._salted(df, F.pmod(row_hash, F.col(_SALTS)))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._salted(df, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1)))

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.join(F.broadcast(self._hot), self._keys, "left").fillna(
            {_SALTS: 1}
        )
        return with_salt_count.withColumn(SALT, salt).drop(_SALTS)


class Lookup:
    """A checkpointed, flat lookup table with one row per key, for joining to skewed data.

    If its estimated size is within the broadcast threshold, it is broadcast to avoid a shuffle.
    Otherwise hot keys are salted; the ``weight`` column estimates how many rows each key matches.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], weight: str) -> None:
        spark = df.sparkSession
        self._keys = list(keys)
        self.table = checkpoint(df)
        size_bytes, total_weight = self.table.select(
            _estimate_total_bytes(df), F.sum(weight)
        ).first()
        self._is_small = size_bytes <= get_max_broadcast_bytes(spark)
        rows_per_task = max((total_weight or 0) / get_shuffle_partitions(spark), 1.0)
        self._hot_keys = HotKeySalter(self.table, keys, weight, rows_per_task)

    def attach(self, df: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to the table; ``spread_by`` should vary within each key."""
        if self._is_small:
            return df.join(F.broadcast(self.table), self._keys, how)
        salted = self._hot_keys.scatter(df, spread_by)
        replicated = self._hot_keys.replicate(self.table)
        return salted.join(replicated, [*self._keys, SALT], how).drop(SALT)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a flat table and add a broadcast hint if it is within the broadcast threshold."""
    df = checkpoint(df)
    size_bytes = df.select(_estimate_total_bytes(df)).first()[0]
    return (
        F.broadcast(df)
        if size_bytes <= get_max_broadcast_bytes(df.sparkSession)
        else df
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that overestimates the size of a table of scalars and numeric arrays."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += (
                F.coalesce(F.array_size(field.name), F.lit(0)) * _BYTES_PER_FIELD
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))

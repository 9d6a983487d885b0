"""Merge-on-read tables for loads with widely scattered keys; write cost depends only on load size.

Each load is stored as a separate layer, and layers are merged at read time. Compaction merges them
ahead of time without changing query results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hitmill.sinks.commits import Commit, CommittedTable, LoadId

LAYERS_PER_TIER = 16


class LayeredTable(CommittedTable):
    """A merge-on-read table. ``combine`` must be associative and commutative."""

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot unaffected by later merges, optionally limited to keys in ``only``."""
        df = self._read(self._log.latest().partitions.values())
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return self._combine(df).to(self._schema)

    def merge(self, load_id: LoadId, changes: DataFrame) -> None:
        """Append ``changes`` as a layer unless ``load_id`` was applied. Reads no existing data."""
        previous = self._log.latest()
        if not previous.includes(load_id):
            layer = self._layer(previous, changes, 0)
            self._log.append(previous, previous.partitions | layer, load_id)

    def compact(self) -> None:
        """Compact all layers into one."""
        previous = self._log.latest()
        if len(previous.partitions) > 1:
            self._fold(previous, list(previous.partitions))

    def compact_tiers(self, per_tier: int = LAYERS_PER_TIER) -> None:
        """Compact a tier into one layer of the next tier once it reaches ``per_tier`` layers.

        When called after each of n merges, this keeps both the layer count and write amplification
        at O(log n).
        """
        if per_tier < 2:
            raise ValueError("a tier must hold at least two layers")
        tier = 0
        while True:
            previous = self._log.latest()
            layers = [name for name in previous.partitions if _parse_tier(name) == tier]
            if len(layers) < per_tier:
                return
            self._fold(previous, layers)
            tier += 1

    def _fold(self, previous: Commit, layers: Sequence[str]) -> None:
        compacted_df = self._combine(
            self._read(previous.partitions[name] for name in layers)
        )
        remaining_layers = {
            name: path
            for name, path in previous.partitions.items()
            if name not in layers
        }
        tier = max(map(_parse_tier, layers)) + 1
        self._log.append(
            previous, remaining_layers | self._layer(previous, compacted_df, tier)
        )

    def _layer(self, previous: Commit, df: DataFrame, tier: int) -> dict[str, str]:
        folder = previous.new_folder()
        df.to(self._schema).write.parquet(self._data.child(folder))
        return {f"{tier}.{previous.version + 1}": folder}


def _parse_tier(layer: str) -> int:
    return int(layer.partition(".")[0])

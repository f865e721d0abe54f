"""Merge-on-read Parquet tables that support upserts by key without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.storage import (
    exists,
    list_complete_dirs,
    mark_complete,
    remove_owned_dir,
    save_table,
    scratch_table,
)

LAYERS_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class LayeredTable:
    """A table stored as numbered layers, where the latest layer with a key holds its current rows.

    An update writes only the changed keys. Layer 0 and every 16th layer after it are full
    snapshots, so a read merges at most 16 layers and older ones can be deleted. Nothing is
    modified in place, so an interrupted write leaves the previous state readable.

    With `retire_own_layers`, each snapshot deletes the layers older than the previous snapshot, but
    only those created by this instance. `outdated_folders` lists those left by earlier runs.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    retire_own_layers: bool = False
    _created: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def write(self, layer: int, changes: DataFrame) -> None:
        """Upsert `changes`, replacing all rows for its keys. Layers must be consecutive from 0."""
        if self.retire_own_layers and not exists(self.spark, self._folder(layer)):
            self._created.add(layer)
        if layer == 0 or layer % LAYERS_PER_SNAPSHOT:
            save_table(changes, self._folder(layer))
        else:
            # The changes are read twice, but a streaming micro-batch must be computed only once.
            with scratch_table(changes) as staged_changes:
                save_table(
                    self._overlay(self.read(layer - 1), staged_changes),
                    self._folder(layer),
                )
        mark_complete(self.spark, self._folder(layer))
        for expired_layer in [
            created
            for created in self._created
            if created < _oldest_retained_layer(layer)
        ]:
            remove_owned_dir(self.spark, self._folder(expired_layer))
            self._created.remove(expired_layer)

    def outdated_folders(self) -> list[str]:
        """List the layer directories no longer needed by new reads or replayed writes."""
        oldest_retained = _oldest_retained_layer(self._newest_layer())
        return [
            self._folder(layer) for layer in self._layers() if layer < oldest_retained
        ]

    def read(self, layer: int | None = None) -> DataFrame:
        """Read the table as of `layer`, which defaults to the latest complete layer."""
        if layer is None:
            layer = self._newest_layer()
        snapshot_layer = layer - layer % LAYERS_PER_SNAPSHOT
        snapshot = self.spark.read.parquet(self._folder(snapshot_layer))
        if layer == snapshot_layer:
            return snapshot
        delta_dirs = [
            self._folder(delta_layer)
            for delta_layer in range(snapshot_layer + 1, layer + 1)
        ]
        changes = (
            self.spark.read.option("basePath", self.path)
            .parquet(*delta_dirs)
            .selectExpr(
                "*", f"max(layer) OVER (PARTITION BY {', '.join(self.key)}) AS _newest"
            )
            .filter("layer = _newest")
            .drop("layer", "_newest")
        )
        return self._overlay(snapshot, changes)

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes.select(*self.key), list(self.key), "left_anti"
        )
        return unchanged_df.unionByName(changes).select(*base_df.columns)

    def _newest_layer(self) -> int:
        if not (layers := self._layers()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return layers[-1]

    def _layers(self) -> list[int]:
        layer_dirs = list_complete_dirs(self.spark, self._folder("*"))
        return sorted(int(layer_dir.rpartition("=")[2]) for layer_dir in layer_dirs)

    def _folder(self, layer: int | str) -> str:
        return f"{self.path}/layer={layer}"


def _oldest_retained_layer(layer: int) -> int:
    return layer - layer % LAYERS_PER_SNAPSHOT - LAYERS_PER_SNAPSHOT

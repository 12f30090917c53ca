"""A merge-on-read Parquet table that supports upserts by key without a full rewrite."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from staffmart.errors import SetupError
from staffmart.operators.sieve import bloom_filter_join
from staffmart.runtime import create_local_df, pin
from staffmart.sources import filesystem

_STORAGE_SLOTS = ("a", "b")
_LAYER = "layer"
_FINISHED = "_FINISHED"

# Compact delta layers into the base once they reach this fraction of its size, or this count.
_MAX_UPDATE_SHARE = 0.25
_MAX_UPDATES = 100


class _LayerStack(NamedTuple):
    """A storage directory and the ids of its committed layers, base layer first."""

    layers: list[int]
    folder: str

    def layer_folder(self, layer: int) -> str:
        return f"{self.folder}/{_LAYER}={layer}"


class LayeredTable:
    """A base layer plus one delta layer per update. Each key is read from its latest layer.

    An update writes only its own rows and becomes visible once its commit marker exists, so a
    failed write leaves the table unchanged. Compaction writes the new base to the inactive one of
    two storage slots. A new path is treated as an empty table, and a path containing unrelated
    data is rejected. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        if not filesystem.contains_only(spark, path, _STORAGE_SLOTS):
            raise SetupError(f"{path} holds other data than an incremental table")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def next_layer(self) -> int:
        """Return the next layer id, or 0 if the table has never been written."""
        active, _ = self._stacks()
        return max(active.layers, default=-1) + 1

    def all_versions(self) -> DataFrame:
        """Return current rows and superseded rows not yet compacted. Cheaper than :meth:`read`."""
        active, _ = self._stacks()
        return self._scan(active).drop(_LAYER)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to ``keys``, which must be distinct.

        Bloom filters avoid shuffling rows whose key was neither updated nor requested.
        """
        active, _ = self._stacks()
        df = self._scan(active)
        if keys is not None:
            df = bloom_filter_join(df, keys, [self.key], "left_semi")
        if len(active.layers) > 1:
            updates = df.filter(col(_LAYER).isin(active.layers[1:]))
            latest_layers = updates.groupBy(self.key).agg(F.max(_LAYER).alias("_last"))
            df = bloom_filter_join(df, pin(latest_layers), [self.key])
            df = df.filter(isnull("_last") | (col(_LAYER) == col("_last")))
        return df.drop(_LAYER, "_last")

    def replace_keys(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key."""
        active, _ = self._stacks()
        layer_dir = active.layer_folder(self.next_layer())
        df.write.parquet(layer_dir, mode="overwrite")
        filesystem.write_note(self.spark, f"{layer_dir}/{_FINISHED}", "")
        if active.layers and self._is_due_for_folding(active):
            self.fold()

    def fold(self) -> None:
        """Compact the table into a single layer, which can be read without a join."""
        active, inactive = self._stacks()
        if len(active.layers) > 1:
            latest_layer = active.layers[-1]
            df = self.read().withColumn(_LAYER, lit(latest_layer))
            df.write.partitionBy(_LAYER).option(
                "partitionOverwriteMode", "static"
            ).parquet(inactive.folder, mode="overwrite")
            filesystem.write_note(
                self.spark, f"{inactive.layer_folder(latest_layer)}/{_FINISHED}", ""
            )

    def _scan(self, stack: _LayerStack) -> DataFrame:
        schema = f"{self.schema}, {_LAYER} bigint"
        if not stack.layers:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(stack.folder)
        return df.filter(col(_LAYER).isin(stack.layers))

    def _is_due_for_folding(self, stack: _LayerStack) -> bool:
        base_bytes = filesystem.get_directory_size(
            self.spark, stack.layer_folder(stack.layers[0])
        )
        delta_bytes = (
            filesystem.get_directory_size(self.spark, stack.folder) - base_bytes
        )
        return (
            delta_bytes >= base_bytes * _MAX_UPDATE_SHARE
            or len(stack.layers) >= _MAX_UPDATES
        )

    def _stacks(self) -> list[_LayerStack]:
        """Return the active stack (the one with the newer base), then the inactive stack."""
        stacks = []
        for slot_dir in (f"{self.path}/{slot}" for slot in _STORAGE_SLOTS):
            names = filesystem.list_dirs_containing(self.spark, slot_dir, _FINISHED)
            stacks.append(
                _LayerStack(
                    sorted(int(name.partition("=")[2]) for name in names), slot_dir
                )
            )
        return sorted(stacks, reverse=True)

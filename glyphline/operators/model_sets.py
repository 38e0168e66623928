"""Apply many models at once, each to the rows that match its key.

The weights table grows with the number of scopes, so it is broadcast in full only if its row count is
small. Otherwise the weights of hot keys are broadcast, within the same limit, and the remaining rows are
cogrouped with their weights in a shuffle. There a key's rows and its versions are each split into shards,
and a task processes one tile (row shard by version shard) at a time, however large the key is on either side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, confusion_cells, models_by_key
from glyphline.functions.matrices import feature_matrix, row_groups
from glyphline.session import BROADCAST_ROWS, materialize

# Takes one key's rows with a valid img, their feature matrix and the key's models (possibly empty).
# Yields the output columns in chunks.
Kernel = Callable[[pa.Table, np.ndarray, Sequence[LinearModel]], Iterator[Sequence]]

_SHARDS = ["row_shard", "version_shard"]


@dataclass(frozen=True)
class ModelSetLimits:
    broadcast_bytes: int = 32 << 20
    tile_rows: int = 10_000
    tile_versions: int = 500


class ModelSet:
    """The model versions in a weights table, looked up by ``keys``: either model name, or name and version."""

    def __init__(
        self,
        weights: DataFrame,
        keys: Sequence[str],
        width: int = IMAGE_WIDTH,
        limits: ModelSetLimits = ModelSetLimits(),
    ):
        self.weights = weights
        self.keys = list(keys)
        self.width = width
        self.limits = limits
        self._max_shared_rows = limits.broadcast_bytes // (width * 8)
        self._shared = (
            self._broadcast(weights)
            if weights.count() <= self._max_shared_rows
            else None
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid img and replace it with ``prediction``, null where the key has no weights.

        The keys must identify a single version.
        """

        def kernel(
            valid_rows: pa.Table, features: np.ndarray, models: Sequence[LinearModel]
        ) -> Iterator[Sequence]:
            yield *valid_rows.columns, (
                models[0].predict(features)
                if models
                else pa.nulls(len(valid_rows), pa.int64())
            )

        return self.apply(
            df,
            kernel,
            StructType(df.drop("img").schema.fields).add("prediction", "long"),
        )

    def confusion(self, df: DataFrame) -> DataFrame:
        """Compute partial confusion counts for every version over the labelled rows that match its key."""

        def kernel(
            valid_rows: pa.Table, features: np.ndarray, models: Sequence[LinearModel]
        ) -> Iterator[Sequence]:
            labels = valid_rows["label"].to_numpy()
            for model in models:
                cells = confusion_cells(model, features, labels)
                yield [model.name] * len(cells[0]), [model.version] * len(
                    cells[0]
                ), *cells

        schema = "model_name string, model_version bigint, label bigint, prediction bigint, n_rows bigint"
        return self.apply(
            df.where("label IS NOT NULL"), kernel, StructType.fromDDL(schema)
        )

    def apply(self, df: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Run a kernel over ``df``, which must have the key columns, an ``img`` and a unique ``row_id``."""
        schema = schema.toNullable()
        keys = self.keys
        width = self.width
        output_schema = to_arrow_schema(schema)
        passthrough_columns = df.drop("img").columns

        def run_kernel(
            batch: pa.Table, lookup_keys: Sequence[str], get_models: Callable
        ) -> pa.Table:
            features, is_valid = feature_matrix(batch["img"], width)
            valid_rows = batch.drop_columns("img").filter(is_valid)
            chunks = [
                pa.table(list(columns), schema=output_schema)
                for key, indices in row_groups(valid_rows, lookup_keys)
                for columns in kernel(
                    valid_rows.select(passthrough_columns).take(indices),
                    features[indices],
                    get_models(key),
                )
            ]
            return pa.concat_tables(
                [output_schema.empty_table(), *chunks]
            ).combine_chunks()

        def apply_with_broadcast(
            input_df: DataFrame, broadcast_models: Broadcast
        ) -> DataFrame:
            def get_models(key: tuple) -> list[LinearModel]:
                return [
                    LinearModel(**fields)
                    for fields in broadcast_models.value.get(key, [])
                ]

            def process_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield from run_kernel(
                        pa.table(batch), keys, get_models
                    ).to_batches()

            return input_df.mapInArrow(process_batches, schema)

        def process_tiles(tile_rows: pa.Table, tile_weights: pa.Table) -> pa.Table:
            models = models_by_key(tile_weights, keys + _SHARDS)
            return run_kernel(
                tile_rows, keys + _SHARDS, lambda key: models.get(key, [])
            )

        if self._shared is not None:
            return apply_with_broadcast(df, self._shared)

        hot_keys, large_keys, n_buckets = self._size_up(df)
        hot_rows, hot_weights = (
            side.join(hot_keys, self._is_key(), "left_semi")
            for side in (df, self.weights)
        )
        other_rows, other_weights = (
            side.join(hot_keys, self._is_key(), "left_anti")
            for side in (df, self.weights)
        )
        row_tiles = self._tiles(
            other_rows,
            large_keys,
            n_buckets,
            identity="row_id",
            own="row",
            other="version",
        )
        weight_tiles = self._tiles(
            other_weights,
            large_keys,
            n_buckets,
            identity="model_version",
            own="version",
            other="row",
        )
        cogroup_results = row_tiles.cogroup(weight_tiles).applyInArrow(
            process_tiles, schema
        )
        return apply_with_broadcast(hot_rows, self._broadcast(hot_weights)).union(
            cogroup_results
        )

    def _broadcast(self, weights: DataFrame) -> Broadcast:
        grouped_models = models_by_key(weights.toArrow(), self.keys)
        model_dicts = {
            key: [vars(model) for model in models]
            for key, models in grouped_models.items()
        }
        return weights.sparkSession.sparkContext.broadcast(model_dicts)

    def _is_key(self) -> Column:
        """Return the join condition on the ``key`` of a key statistics table. Struct equality makes it null-safe."""
        return F.struct(*self.keys) == F.col("key")

    def _size_up(self, df: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the hot keys to broadcast, the keys that need multiple tiles, and the total size in full tiles."""
        versions = self.weights.groupBy("model_name", "model_version").count()
        key_stats = materialize(
            df.selectExpr(*self.keys, "0L AS n_classes")
            .union(versions.select(*self.keys, "count"))
            .groupBy(F.struct(*self.keys).alias("key"))
            .agg(
                F.expr(
                    f"count_if(n_classes = 0) / {self.limits.tile_rows} AS row_load"
                ),
                F.expr(
                    f"count_if(n_classes > 0) / {self.limits.tile_versions} AS version_load"
                ),
                F.expr("greatest(sum(n_classes), 1) AS weight_rows"),
            )
        )
        total_row_load, total_version_load = key_stats.agg(
            F.sum("row_load"), F.sum("version_load")
        ).first()
        n_buckets = math.ceil(total_row_load + total_version_load)
        # A hot key's share of the broadcast limit is less than its share of the rows, so all hot keys fit together.
        hot_keys = key_stats.where(
            F.col("weight_rows") * total_row_load
            < F.col("row_load") * self._max_shared_rows
        )
        # Each large key fills at least one tile, so there are at most ``n_buckets`` of them.
        large_keys = key_stats.where("row_load > 1 OR version_load > 1")
        return (
            F.broadcast(hot_keys),
            F.broadcast(large_keys) if n_buckets <= BROADCAST_ROWS else large_keys,
            n_buckets,
        )

    def _tiles(
        self,
        df: DataFrame,
        large_keys: DataFrame,
        n_buckets: int,
        identity: str,
        own: str,
        other: str,
    ) -> GroupedData:
        """Hash each row to one shard of the ``own`` dimension and replicate it to every shard of ``other``.

        Most keys are far smaller than a tile, so tiles are hashed into buckets of about one full tile each.
        """
        tiles = df.join(large_keys, self._is_key(), "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({identity}), greatest(ceil({own}_load), 1)) AS {own}_shard",
            f"explode(sequence(0L, greatest(ceil({other}_load), 1) - 1)) AS {other}_shard",
        )
        return tiles.withColumn(
            "bucket", F.pmod(F.xxhash64(*self.keys, *_SHARDS), F.lit(n_buckets))
        ).groupBy("bucket")

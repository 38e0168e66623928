"""L1-induced sparsity of each model version and weight changes between versions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.matrices import to_list_array
from glyphline.operators.history import VERSION_KEYS
from glyphline.operators.ordered import LastNonNull, with_preceding_aggregates
from glyphline.session import broadcast_if_small


def compute_sparsity_stats(weights: DataFrame, width: int = IMAGE_WIDTH) -> DataFrame:
    """Count each version's nonzero weights and used pixels, and compute its L1 distance from the previous version.

    A class missing from one of the two versions is treated as having zero weights there.
    """
    n_words = -(-width // 64)

    def compute_class_stats(current: pa.Array, previous: pa.Array) -> pa.Array:
        new, old = np.zeros((2, len(current), n_words * 64))
        for matrix, lists in ((new, current), (old, previous)):
            matrix[np.flatnonzero(lists.is_valid()), :width] = (
                lists.flatten().to_numpy().reshape(-1, width)
            )
        bitmask = to_list_array(np.packbits(new != 0, axis=1).view(np.int64))
        stats = {
            "n_nonzero": np.count_nonzero(new, axis=1),
            "used": bitmask,
            "change": np.abs(new - old).sum(axis=1),
        }
        return pa.StructArray.from_arrays(stats.values(), list(stats))

    class_counts = weights.groupBy(*VERSION_KEYS).agg(
        F.expr("int(count(*)) AS n_classes")
    )
    versions = broadcast_if_small(
        with_preceding_aggregates(
            class_counts,
            ["model_name"],
            ["model_version"],
            previous_version=LastNonNull(F.col("model_version")),
        )
    )
    previous_weights = (
        weights.selectExpr(
            "model_name",
            "model_version AS previous_version",
            "class_label",
            "weights AS before",
        )
        .join(versions, ["model_name", "previous_version"])
        .select(*VERSION_KEYS, "class_label", "before")
    )
    class_stats = F.arrow_udf(
        compute_class_stats, "n_nonzero bigint, used array<bigint>, change double"
    )("weights", "before")
    pixels_used = " + ".join(
        f"bit_count(bit_or(class.used[{word}]))" for word in range(n_words)
    )
    return (
        weights.join(previous_weights, [*VERSION_KEYS, "class_label"], "full")
        .select(*VERSION_KEYS, class_stats.alias("class"))
        .groupBy(*VERSION_KEYS)
        .agg(
            F.expr("sum(class.n_nonzero) AS n_nonzero"),
            F.expr(f"{pixels_used} AS n_pixels_used"),
            F.expr("sum(class.change) AS change"),
        )
        .join(versions, VERSION_KEYS)
        .withColumn(
            "weight_change", F.expr("if(previous_version IS NULL, NULL, change)")
        )
        .select(
            *VERSION_KEYS,
            "n_classes",
            "n_nonzero",
            "n_pixels_used",
            "previous_version",
            "weight_change",
        )
    )

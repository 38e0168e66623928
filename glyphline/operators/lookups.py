"""Join narrow lookup tables to fact tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.session import (
    BROADCAST_ROWS,
    broadcast_if_small,
    has_at_most_rows,
    materialize,
)


class LookupTable:
    """A materialized lookup table that uses a broadcast join if it is small, and a salted join otherwise.

    The salted join counts fact rows per key. A hot key with more than ``task_rows`` rows is spread over as many
    salt values as it needs, and its lookup rows are replicated for each one.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_broadcast_rows: int = BROADCAST_ROWS,
        task_rows: int = 200_000,
    ):
        self.rows = materialize(df)
        self.keys = list(keys)
        self._task_rows = task_rows
        self._is_small = has_at_most_rows(self.rows, max_broadcast_rows)

    def attach(self, facts: DataFrame, condition: str = "true") -> DataFrame:
        """Left join ``facts`` to the lookup table on the keys and ``condition``, adding its non-key columns."""
        lookup, join_keys, output_columns = (
            self.rows,
            self.keys,
            [*facts.columns, *self.rows.drop(*self.keys).columns],
        )
        if self._is_small:
            lookup = F.broadcast(lookup)
        else:
            task_counts = facts.groupBy(*join_keys).agg(
                F.expr(f"ceil(count(*) / {self._task_rows}) AS _n_tasks")
            )
            hot_keys = broadcast_if_small(task_counts.filter("_n_tasks > 1"))
            # Derive the salt from the input partition id so that it is stable across task retries.
            facts = facts.withColumn("_task", F.spark_partition_id()).join(
                hot_keys, join_keys, "left"
            )
            facts = facts.withColumn("_task", F.expr("_task % nvl(_n_tasks, 1)"))
            lookup = lookup.join(hot_keys, join_keys, "left").selectExpr(
                "*", "explode(sequence(0L, nvl(_n_tasks, 1) - 1)) AS _task"
            )
            join_keys = [*join_keys, "_task"]
        join_condition = " AND ".join(
            [*(f"{key} = _own_{key}" for key in join_keys), f"({condition})"]
        )
        lookup = lookup.withColumnsRenamed({key: f"_own_{key}" for key in join_keys})
        return facts.join(lookup, F.expr(join_condition), "left").select(
            *output_columns
        )

"""Running aggregates within groups, without sending an entire group to a single task.

A window partitioned by label or model name sorts a skewed group in one task. To avoid this, the order
column is split by quantile into as many range buckets as there are shuffle partitions. Windows run within
each group and bucket, and a small table of per-bucket aggregates accounts for the preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphline.operators.lookups import LookupTable
from glyphline.session import materialize, get_shuffle_partitions


class PrecedingSum(NamedTuple):
    """The sum of a value over the preceding rows, or 0 if there are none."""

    value: Column

    def running(self, values: Column) -> Column:
        return F.sum(values)

    def of_slice(self, order: Column, descending: bool) -> Column:
        return F.sum(self.value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.zeroifnull(earlier) + F.zeroifnull(later)


class PrecedingMin(NamedTuple):
    """The minimum value over the preceding rows."""

    value: Column

    def running(self, values: Column) -> Column:
        return F.min(values)

    def of_slice(self, order: Column, descending: bool) -> Column:
        return F.min(self.value)

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.least(earlier, later)


class LastNonNull(NamedTuple):
    """The last non-null value in the preceding rows."""

    value: Column

    def running(self, values: Column) -> Column:
        return F.last(values, ignorenulls=True)

    def of_slice(self, order: Column, descending: bool) -> Column:
        return (F.min_by if descending else F.max_by)(
            self.value, F.when(self.value.isNotNull(), order)
        )

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.coalesce(later, earlier)


def with_range_bucket(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``slice``, the quantile bucket index of a numeric column. Buckets are roughly equal in size."""
    n_buckets = get_shuffle_partitions(df.sparkSession)
    df = df.withColumn("_position", F.col(order_col).cast("double"))
    quantiles = df.approxQuantile(
        "_position", [i / n_buckets for i in range(1, n_buckets)], 0.1 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol="_position", outputCol="slice", handleInvalid="keep"
    ).transform(df)
    return bucketed.withColumn("slice", F.expr("int(slice)")).drop("_position")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    **aggregates: PrecedingSum | PrecedingMin | LastNonNull,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows with the same keys.

    Key and order columns must not be null, and the first order column must be numeric. The input is
    scanned three times, so materialize it first if it is expensive to compute.
    """
    df = with_range_bucket(df, order[0])
    direction = F.desc if descending else F.asc

    def build_preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    bucket_aggs = df.groupBy(*keys, "slice").agg(
        *(
            agg.of_slice(F.struct(*order), descending).alias(name)
            for name, agg in aggregates.items()
        )
    )
    bucket_window = build_preceding_window(keys, ["slice"])
    row_window = build_preceding_window([*keys, "slice"], order)
    prefix_cols, merged_cols = {}, {}
    for name, agg in aggregates.items():
        prefix_cols[name] = agg.running(F.col(name)).over(bucket_window)
        merged_cols[name] = agg.merge(
            F.col(name), agg.running(agg.value).over(row_window)
        )
    return (
        df.join(bucket_aggs.withColumns(prefix_cols), [*keys, "slice"])
        .withColumns(merged_cols)
        .drop("slice")
    )


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    max_intervals: int = 200,
) -> DataFrame:
    """Add ``value_col`` to each fact from its key's latest change at or before ``time_col``, or null if none.

    ``changes`` has one row per key and timestamp. If no key has more than ``max_intervals`` changes, facts are
    range-joined to their key's validity intervals. Otherwise values are forward-filled over the distinct
    timestamps of both inputs, which is more expensive but avoids join fan-out.
    """
    if changes.groupBy(key).count().filter(f"count > {max_intervals}").isEmpty():
        valid_to = F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
        intervals = LookupTable(
            changes.select(
                key,
                F.col(time_col).alias("_since"),
                valid_to.alias("_until"),
                value_col,
            ),
            [key],
        )
        range_condition = (
            f"_since <= {time_col} AND ({time_col} < _until OR _until IS NULL)"
        )
        return intervals.attach(facts, range_condition).drop("_since", "_until")

    timestamps = facts.select(key, time_col).unionByName(
        changes.select(key, time_col, value_col), allowMissingColumns=True
    )
    timeline = (
        timestamps.groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn(
            "seconds",
            F.expr(f"CAST({time_col} - TIMESTAMP_NTZ '1970-01-01' AS decimal(24, 6))"),
        )
    )
    filled = with_preceding_aggregates(
        materialize(timeline), [key], ["seconds"], earlier=LastNonNull(F.col(value_col))
    )
    as_of_values = filled.select(
        key, time_col, F.coalesce(value_col, "earlier").alias(value_col)
    )
    return LookupTable(as_of_values, [key, time_col]).attach(facts)

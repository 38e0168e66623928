"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.llm.arrays import reuse_freed_memory
from glyphline.session import (
    BROADCAST_ROWS,
    brief_scratch,
    lend_settings,
    materialize,
    create_scratch_dir,
)

_OPERATOR_SETTINGS = {
    # Delete shuffle files as soon as a step has written its output, instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key_column: str, *value_columns: str
) -> DataFrame:
    """Select the key and value columns, keeping exactly one row per key.

    Rows with a null key are dropped. For duplicate keys, the row with the greatest values is kept. Keys are counted
    first, so the value columns are never shuffled when the keys are already unique.
    """
    df = df.select(F.col(key_column).cast("bigint"), *value_columns).filter(
        F.col(key_column).isNotNull()
    )
    if df.groupBy(key_column).count().filter("count > 1").count() == 0:
        return df
    return (
        df.groupBy(key_column)
        .agg(F.max(F.struct(*value_columns)).alias("row"))
        .select(key_column, "row.*")
    )


def broadcast_if_short(
    df: DataFrame, list_column: str, max_elements: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialize a lookup table of arrays, and add a broadcast hint only if the total element count is small."""
    materialized = materialize(df)
    n_elements = materialized.agg(F.sum(F.size(list_column) + 1)).first()[0] or 0
    return F.broadcast(materialized) if n_elements <= max_elements else materialized


def bind_group_function(
    fn: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind a function's leading arguments for ``applyInArrow``, which fails on a ``functools.partial``."""

    def apply(group: pa.Table) -> pa.Table:
        reuse_freed_memory()
        return fn(*args, group)

    return apply


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step, and delete intermediate tables on exit."""
    with brief_scratch(), lend_settings(spark, _OPERATOR_SETTINGS):
        yield


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to write its result to shared storage and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        location = f"{create_scratch_dir(spark, 'result')}/table"
        with working_space(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(location)
        return spark.read.schema(result.schema).parquet(location)

    return wrapper

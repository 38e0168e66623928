"""Spark session helpers and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glyphline.sources.folders import Folder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BROADCAST_ROWS = 500_000

_scratch_lifetime: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def build_session(
    app_name: str = "glyphline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def lend_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def create_child_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that inherits the parent's SQL and file system config, using ``settings`` as defaults."""
    child_session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if child_session.conf.isModifiable(key) or not key.startswith("spark."):
            child_session.conf.set(key, value)
    return child_session


def transfer_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a child session's DataFrame to ``spark``, so its streaming queries are listed and monitored there."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution cannot size, at least one per core.

    Above that minimum, use ``spark.sql.shuffle.partitions``, ignoring its default of 200 in local mode.
    """
    default = "2" if spark.sparkContext.master.startswith("local") else "200"
    return max(
        2,
        int(spark.conf.get("spark.sql.shuffle.partitions", default)),
        spark.sparkContext.defaultParallelism,
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, for the application's life or a ``brief_scratch``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="glyphline-"))
        root = spark.sparkContext.getCheckpointDir()
    return (
        Folder(spark, root).temporary_child(purpose, _scratch_lifetime.get()).location
    )


@contextmanager
def brief_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _scratch_lifetime.reset, _scratch_lifetime.set(cleanup_stack)
        )
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, to avoid recomputation and keep results stable."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the other side of the join. Larger tables use a regular join, where
    adaptive query execution handles skewed keys.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if has_at_most_rows(materialized_df, max_rows)
        else materialized_df
    )


def has_at_most_rows(materialized_df: DataFrame, max_rows: int) -> bool:
    """Check a materialized table's row count without a shuffle, using one task that stops once over the limit."""
    return materialized_df.coalesce(1).limit(max_rows + 1).count() <= max_rows


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows} {description}.")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)

"""Staged commits for directories of binary files written directly by Spark tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from glyphline.sources.folders import Folder


def publish_folder(
    spark: SparkSession, location: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a hidden staging directory, then rename it to ``location``, which must not exist yet."""
    target = Folder(spark, location)
    if target.exists():
        raise FileExistsError(f"{location} exists already.")
    parent, _, name = target.uri.rpartition("/")
    Folder(spark, parent).commit(
        name, lambda staging: write_fn(Folder(spark, staging).create().uri)
    )

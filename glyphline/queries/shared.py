"""Helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from glyphline.defaults import IMAGE_WIDTH, SHARED_MODEL
from glyphline.functions.linear import LinearModel
from glyphline.session import create_scratch_dir
from glyphline.sources.catalog import read_table
from glyphline.sources.registry import Registry
from glyphline.sources.streams import Scope

RUN_ID = "query"

# Used when a model is missing, so that the empty result still has the expected schema.
PLACEHOLDER_MODEL = LinearModel(
    np.zeros(1, dtype=np.int64), np.zeros(1), np.zeros((1, IMAGE_WIDTH))
)


def report_with_deployed_model(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_report: Callable[[DataFrame, LinearModel], DataFrame],
) -> DataFrame:
    """Build a report on a table using the deployed shared model. The result is empty if none is deployed."""
    df = read_table(spark, data_dir, table_name)
    model = Registry(spark, data_dir).deployed(SHARED_MODEL)
    return (
        build_report(df, model)
        if model
        else build_report(df.limit(0), PLACEHOLDER_MODEL).limit(0)
    )


def load_deployed_and_candidate(
    spark: SparkSession, data_dir: str
) -> list[LinearModel] | None:
    """Load the shared model's deployed and candidate versions, or return None unless both exist and have weights."""
    registry = Registry(spark, data_dir)
    models = registry.load(SHARED_MODEL, registry.roles(SHARED_MODEL))
    return models if all(models) else None


def create_scratch_registry(
    spark: SparkSession, data_dir: str, text_reports: bool = False
) -> Registry:
    """Create a registry that is seeded with the history in ``data_dir`` and writes changes to a scratch directory."""
    scratch_dir = create_scratch_dir(spark, "registry")
    return Registry(
        spark, scratch_dir, data_dir, f"{scratch_dir}/reports" if text_reports else None
    )


def create_scratch_scope(spark: SparkSession) -> Scope:
    """Create an empty scope in a scratch directory."""
    return Scope(spark, create_scratch_dir(spark, "streams"), "trial")

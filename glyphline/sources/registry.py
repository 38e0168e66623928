"""Model registry that stores versions, weights, stage transitions and validation reports.

Every change is an idempotent append keyed by the caller's ``run_id``. Retrying with the same id
completes any missing writes without creating duplicates. A registry supports one writer at a time
and any number of readers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.defaults import C_VALUE, GENERATED
from glyphline.functions.linear import LinearModel, models_from_rows
from glyphline.functions.times import utc_now
from glyphline.operators.history import (
    VERSION_KEYS,
    get_latest_stages,
    get_version_roles,
)
from glyphline.sources.catalog import SCHEMAS
from glyphline.sources.reports import TextReports
from glyphline.sources.tables import AppendTable

FIT_SCHEMA = (
    "model_name string, class_label bigint, n_rows bigint, intercept double, weights array<double>, "
    "objective double, c_value double"
)
DECISION_SCHEMA = (
    "model_name string, deployed_version bigint, candidate_version bigint, n_rows bigint, deployed_score double, "
    "candidate_score double, deployed_objective double, candidate_objective double, accepted boolean"
)
REFIT_SCHEMA = (
    "model_name string, model_version bigint, role string, n_test bigint, coefficients array<double>, "
    "objective double, score double"
)


def make_model_run_id(run_id: str, model_name: str) -> str:
    """Derive a per-model append id so that jobs for different models can share a ``run_id``."""
    return f"{run_id}-{hashlib.sha256(model_name.encode()).hexdigest()[:12]}"


class VersionRoles(NamedTuple):
    """A model's deployed version and the candidate version awaiting validation. Either may be None."""

    deployed: int | None = None
    candidate: int | None = None


class Registry:
    """A model registry in a data directory. ``history`` points to a read-only base registry that this one extends.

    If ``report_location`` is set, reports are also written there as plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history: str | None = None,
        report_location: str | None = None,
    ):
        def open_table(name: str) -> AppendTable:
            history_path = f"{history}/{name}.parquet" if history else None
            return AppendTable(
                spark, f"{location}/{name}.parquet", SCHEMAS[name], history_path
            )

        self.spark, self.location = spark, location
        self.versions = open_table("model_versions")
        self.weights = open_table("model_weights")
        self.stage_log = open_table("stage_log")
        self.reports = open_table("report_lines")
        self.text_reports = (
            TextReports(spark, report_location) if report_location else None
        )
        # Persist each run's results before acting on them so that a retry uses the same results.
        self.fits = AppendTable(spark, f"{location}/fits.parquet", FIT_SCHEMA)
        self.refits = AppendTable(spark, f"{location}/refits.parquet", REFIT_SCHEMA)
        self.decisions = AppendTable(
            spark, f"{location}/decisions.parquet", DECISION_SCHEMA
        )

    def set_aside_location(self, run_id: str, dataset_name: str) -> str:
        """Return the quarantine path for the rows of a dataset that a run rejected."""
        return f"{self.location}/set_aside/{run_id}/{dataset_name}"

    def roles(self, model_name: str) -> VersionRoles:
        rows = get_version_roles(_read_model_rows(self.stage_log, model_name)).collect()
        return (
            VersionRoles(rows[0].deployed_version, rows[0].candidate_version)
            if rows
            else VersionRoles()
        )

    def final_stages(self) -> DataFrame:
        """Return the latest stage of each logged version as ``final_stage``."""
        return get_latest_stages(self.stage_log.read()).selectExpr(
            *VERSION_KEYS, "stage AS final_stage"
        )

    def load(
        self, model_name: str, versions: Sequence[int | None]
    ) -> list[LinearModel | None]:
        """Load the given versions of a model, returning None for any version without weights."""
        weights_df = _read_model_rows(self.weights, model_name).filter(
            F.col("model_version").isin(*versions)
        )
        models_by_version = {
            model.version: model for model in models_from_rows(weights_df.toArrow())
        }
        return [models_by_version.get(version) for version in versions]

    def deployed(self, model_name: str) -> LinearModel | None:
        """Load the deployed version, or return None if there is none or it has no weights."""
        return self.load(model_name, [self.roles(model_name).deployed])[0]

    def c_values(self, model_name: str, versions: Sequence[int]) -> list[float]:
        """Return the C value each version was trained with, falling back to the default if none is recorded."""
        versions_df = _read_model_rows(self.versions, model_name).filter(
            F.col("model_version").isin(*versions)
        )
        c_by_version = dict(versions_df.select("model_version", "c_value").collect())
        return [c_by_version.get(version, C_VALUE) for version in versions]

    def register(
        self, run_id: str, train_fn: Callable[[], DataFrame], also: str | None = None
    ) -> DataFrame:
        """Save each model returned by ``train_fn`` as its next version, then log it as generated.

        ``train_fn`` returns ``FIT_SCHEMA`` rows plus any extra columns declared in ``also``, and is not called again
        once they are saved. Returns the saved rows, read back with their ``model_version``. A row with null
        weights represents a failed fit: it remains in ``fits`` but is not registered.
        """
        fits_df = self.fits.append(run_id, train_fn, also).filter("weights IS NOT NULL")
        versions_df = self.versions.append(
            run_id, lambda: self._next_versions(fits_df, run_id)
        )
        versioned_fits_df = fits_df.join(
            versions_df.select(*VERSION_KEYS), "model_name"
        )
        self.weights.append(
            run_id,
            lambda: versioned_fits_df.select(
                *VERSION_KEYS, "class_label", "intercept", "weights"
            ),
        )
        self.log_stages(
            f"{run_id}-registered",
            versions_df.withColumns({"stage": F.lit(GENERATED), "step": F.lit(1)}),
        )
        return versioned_fits_df

    def log_stages(self, run_id: str, transitions_df: DataFrame) -> DataFrame:
        """Atomically append ``(model_name, step, model_version, stage)`` rows, ordered by ``step`` within each model.

        Returns the new log entries, including ``step``.
        """
        entries_df = transitions_df.selectExpr(
            "model_name", "bigint(step) AS step", "model_version", "stage"
        )
        return _append_with_ordered_ids(
            self.stage_log,
            run_id,
            entries_df.withColumn("logged_at", utc_now()),
            "log_id",
        )

    def add_report_lines(self, run_id: str, lines_df: DataFrame) -> None:
        """Append ``(model_name, step, line_text)`` rows to the reports, backfilling new text reports with existing lines."""
        existing_df = self.reports.read()
        entries_df = lines_df.selectExpr(
            "model_name", "bigint(step) AS step", "line_text"
        )
        appended_df = _append_with_ordered_ids(
            self.reports, run_id, entries_df, "line_id"
        )
        if self.text_reports:
            if not self.text_reports.folder.names():
                self.text_reports.append(
                    "earlier.lines",
                    existing_df.join(appended_df, "line_id", "left_anti"),
                )
            self.text_reports.append(run_id, appended_df)

    def reported_by(self, run_id: str) -> DataFrame:
        """Return the ``(model_name, line_text)`` rows appended by a run, read from the text reports if configured."""
        lines_df = self.spark.read.parquet(
            (self.reports.folder / run_id).location
        ).select("model_name", "line_text")
        return (
            self.text_reports.read(run_id, lines_df) if self.text_reports else lines_df
        )

    def copy_to(self, location: str) -> None:
        """Copy this registry to a new location, writing each table as a single append.

        Use this to get a writable copy of a read-only data directory, or to compact a registry after many runs.
        """
        target = Registry(self.spark, location)
        for table_name in ("versions", "weights", "reports", "stage_log"):
            if set(getattr(target, table_name).folder.names()) - {"copied"}:
                raise FileExistsError(f"{location} already holds a registry.")
            getattr(target, table_name).append("copied", getattr(self, table_name).read)

    def _next_versions(self, fits_df: DataFrame, run_id: str) -> DataFrame:
        """Assign each model's next version, avoiding collisions with versions found only in the weights or stage log."""
        version_dfs = (
            table.read().select(*VERSION_KEYS)
            for table in (self.versions, self.weights, self.stage_log)
        )
        existing_versions_df = reduce(DataFrame.union, version_dfs)
        return (
            existing_versions_df.unionByName(
                fits_df.select("model_name", "c_value"), allowMissingColumns=True
            )
            .groupBy("model_name")
            .agg(
                F.expr("coalesce(max(model_version), 0) + 1 AS model_version"),
                F.max("c_value").alias("c_value"),
            )
            .filter("c_value IS NOT NULL")
            .withColumns(
                {
                    "model_path": F.lit(f"{self.weights.folder.location}/{run_id}"),
                    "saved_at": utc_now(),
                }
            )
        )


def _read_model_rows(table: AppendTable, model_name: str) -> DataFrame:
    return table.read().filter(F.col("model_name") == model_name)


def _append_with_ordered_ids(
    table: AppendTable, run_id: str, entries_df: DataFrame, id_column: str
) -> DataFrame:
    """Append entries with ids that start above the current maximum and increase by model name and step."""

    def assign_ids() -> DataFrame:
        max_id_row = table.read().select(id_column).orderBy(F.desc(id_column)).first()
        first_id = max_id_row[0] + 1 if max_id_row else 1
        return entries_df.orderBy("model_name", "step").withColumn(
            id_column, F.monotonically_increasing_id() + first_id
        )

    return table.append(run_id, assign_ids, also="step bigint")

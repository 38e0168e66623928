"""Plain-text validation reports. Print one, oldest line first, with ``cat <location>/*/model_name=<name>/*.txt``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphline.session import get_shuffle_partitions
from glyphline.sources.folders import Folder, validate_name


class TextReports:
    """Append-only report storage. Each append creates an immutable numbered folder, partitioned by model."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def append(self, run_id: str, lines_df: DataFrame) -> None:
        """Write ``(line_id, model_name, line_text)`` rows, unless this run has already been committed."""
        sorted_df = (
            lines_df.select(_folder_name().alias("model_name"), "line_id", "line_text")
            .repartitionByRange(
                get_shuffle_partitions(self.spark), "model_name", "line_id"
            )
            .sortWithinPartitions("model_name", "line_id")
        )
        self.folder.commit(
            self._name_of(run_id),
            sorted_df.drop("line_id").write.partitionBy("model_name").text,
        )

    def read(self, run_id: str, models_df: DataFrame) -> DataFrame:
        """Read the ``(model_name, line_text)`` rows that a run wrote for the models in ``models_df``."""
        lines_df = self.spark.read.text(
            (self.folder / self._name_of(run_id)).location, recursiveFileLookup=True
        )
        partition_value = F.regexp_extract(
            "_metadata.file_path", r"/model_name=([^/]*)/[^/]*\z", 1
        )
        name_lookup_df = models_df.select(
            "model_name", _folder_name().alias("folder")
        ).distinct()
        return (
            lines_df.withColumn("folder", partition_value)
            .join(name_lookup_df, "folder")
            .selectExpr("model_name", "value AS line_text")
        )

    def _name_of(self, run_id: str) -> str:
        folders_by_run_id = {
            name.partition("-")[2]: name for name in self.folder.names()
        }
        return folders_by_run_id.get(
            run_id, f"{len(folders_by_run_id):08d}-{validate_name(run_id)}"
        )


def _folder_name() -> Column:
    """Return the model name if it is a safe folder name, otherwise a sanitized name with a hash suffix."""
    sanitized_name = F.expr(
        "left(regexp_replace(model_name, '[^A-Za-z0-9._-]', ''), 100)"
    )
    is_safe = (sanitized_name == F.col("model_name")) & (sanitized_name != "")
    return F.when(is_safe, sanitized_name).otherwise(
        F.concat_ws("~", sanitized_name, F.md5("model_name"))
    )

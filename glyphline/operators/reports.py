"""Validation reports: two lines of text for every comparison of a candidate with the deployed version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import GATE_MARGIN
from glyphline.functions.numbers import NUMBER, is_number
from glyphline.operators.gate import passes_gate
from glyphline.operators.ordered import LastNonNull, with_preceding_aggregates

# Placeholders: role (deployed or generated), model version and score.
REPORT_LINE_FORMAT = "%s model version: %s scores: %s"


def report_lines(comparisons: DataFrame) -> DataFrame:
    """Format each comparison as two ``(model_name, step, line_text)`` rows. A missing score is written as ``nan``."""
    unpivoted = comparisons.filter("deployed_version IS NOT NULL").selectExpr(
        "model_name",
        """stack(2, 1, 'deployed', deployed_version, deployed_score, 2, 'generated', candidate_version, candidate_score)
           AS (step, role, version, score)""",
    )
    text = F.format_string(
        REPORT_LINE_FORMAT,
        "role",
        "version",
        F.expr("coalesce(string(nanvl(score, NULL)), 'nan')"),
    )
    return unpivoted.select("model_name", "step", text.alias("line_text"))


def with_report_fields(lines: DataFrame) -> DataFrame:
    """Add ``role``, ``model_version`` and ``score``. Malformed lines get a null role; ``nan`` scores become null."""
    pattern = (
        r"\A"
        + REPORT_LINE_FORMAT
        % ("(deployed|generated)", "([0-9]{1,18})", f"(nan|{NUMBER})")
        + r"\z"
    )
    role, version, score = (
        F.regexp_extract("line_text", pattern, group) for group in (1, 2, 3)
    )
    return lines.withColumns(
        {
            "role": F.when((score == "nan") | is_number(score), role),
            "model_version": version.try_cast("bigint"),
            "score": F.when(score != "nan", score.try_cast("double")),
        }
    )


def parse_comparisons(lines: DataFrame, margin: float = GATE_MARGIN) -> DataFrame:
    """Pair each ``deployed`` line with an immediately following ``generated`` line and add the gate decision."""
    parsed = with_report_fields(lines).drop("line_text")
    next_line = LastNonNull(F.struct("role", "model_version", "score"))
    return (
        with_preceding_aggregates(
            parsed, ["model_name"], ["line_id"], descending=True, next_line=next_line
        )
        .filter("role = 'deployed' AND next_line.role = 'generated'")
        .selectExpr(
            "line_id",
            "model_name",
            "model_version AS deployed_version",
            "score AS deployed_score",
            "next_line.model_version AS candidate_version",
            "next_line.score AS candidate_score",
        )
        .withColumn("accepted", passes_gate(margin))
    )

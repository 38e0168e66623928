"""Streaming monitors that maintain metrics in result tables.

A monitor is a streaming aggregation without a watermark, so late events are never dropped. Its state holds one
row per result row, and each micro-batch upserts only the changed rows. A monitor that uses a model is pinned to
that version. Each table is owned by the job that created it, so monitoring a new version requires a new table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import IMAGE_WIDTH
from glyphline.functions.linear import LinearModel, make_multi_predict_udf
from glyphline.functions.times import hour_start, week_start
from glyphline.operators.features import is_valid_example
from glyphline.operators.history import VERSION_KEYS, get_latest_stages
from glyphline.operators.metrics import confusion_counts, macro_precision
from glyphline.operators.pixels import pixel_moments
from glyphline.operators.scoring import with_example_fields, with_prediction
from glyphline.session import materialize
from glyphline.sources.folders import Folder
from glyphline.sources.streams import ReaderGroup
from glyphline.sources.tables import UpsertTable
from glyphline.streaming.repeats import first_deliveries


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation and its key columns."""

    rows: DataFrame
    keys: Sequence[str]

    def table(self, location: str) -> UpsertTable:
        """Return the result table that ``start`` maintains at ``location``."""
        return UpsertTable(
            self.rows.sparkSession,
            location,
            self.rows.schema.toNullable().toDDL(),
            self.keys,
        )

    def start(self, location: str, group: ReaderGroup) -> StreamingQuery:
        """Start updating the result table. Raise ``ValueError`` if another job owns it, to avoid mixing counts."""
        spark = self.rows.sparkSession
        owner_folder = Folder(spark, f"{location}/_owner")
        owner_id = hashlib.sha256(
            Folder(spark, group.checkpoint).uri.encode()
        ).hexdigest()
        if set(owner_folder.names()) - {owner_id}:
            raise ValueError(
                f"{location} is kept by a monitor of another stream, model, version or group."
            )
        (owner_folder / owner_id).create()
        upsert_batch = self._updater(location)
        return group.consume(
            self.rows, lambda changes, _: upsert_batch(changes), "update"
        )

    def _updater(self, location: str) -> Callable[[DataFrame], object]:
        return self.table(location).upsert


class PrecisionMonitor(Monitor):
    """Tracks macro precision per key. This is a chained aggregation, so confusion counts use a separate table."""

    def table(self, location: str) -> UpsertTable:
        schema = self._scores(self._counts(location).read()).schema.toNullable().toDDL()
        return UpsertTable(
            self.rows.sparkSession, f"{location}/scores", schema, self.keys
        )

    def _updater(self, location: str) -> Callable[[DataFrame], object]:
        counts = self._counts(location)
        scores = self.table(location)

        def upsert_batch(changes: DataFrame) -> None:
            changed_keys = counts.upsert(changes).select(*self.keys).distinct()
            scores.upsert(
                self._scores(
                    counts.read().join(changed_keys, list(self.keys), "left_semi")
                )
            )

        return upsert_batch

    def _counts(self, location: str) -> UpsertTable:
        return Monitor(self.rows, [*self.keys, "label", "prediction"]).table(
            f"{location}/counts"
        )

    def _scores(self, confusion: DataFrame) -> DataFrame:
        return macro_precision(confusion, self.keys).selectExpr(
            *self.keys, "n_rows AS n_labelled", "score"
        )


def traffic(messages: DataFrame) -> Monitor:
    """Track daily deliveries per scope, plus deduplicated counts of events, bytes and events over an hour late."""
    keys = ["scope_name", "stored_day"]
    message_stats = messages.selectExpr(
        "event_id",
        "scope_name",
        "date(stored_at) AS stored_day",
        "octet_length(message) AS size",
        "stored_at - sent_at > INTERVAL 1 HOUR AS late",
    )
    deliveries = message_stats.selectExpr(*keys, "false AS is_event")
    unique_events = first_deliveries(message_stats).selectExpr(
        *keys, "true AS is_event", "size", "late"
    )
    counts = (
        deliveries.unionByName(unique_events, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(NOT is_event) AS n_rows"),
            F.expr("count_if(is_event) AS n_events"),
            F.expr("coalesce(sum(size), 0) AS n_bytes"),
            F.expr("count_if(late) AS n_late"),
        )
    )
    return Monitor(counts, keys)


def distinct_messages(messages: DataFrame) -> Monitor:
    """Track total and approximate distinct messages per scope, using a bounded-size HLL sketch (about 0.6% error)."""
    # Hash the messages first: the sketch ignores empty strings, which are valid messages here.
    sketch = "hll_sketch_agg(if(message IS NULL, NULL, xxhash64(message)), 15)"
    counts = messages.groupBy("scope_name").agg(
        F.expr("count(message) AS n_rows"),
        F.expr(f"least(hll_sketch_estimate({sketch}), count(message)) AS n_distinct"),
    )
    return Monitor(counts, ["scope_name"])


def current_stages(stage_log: DataFrame) -> Monitor:
    """Track the latest stage of each model version. A late entry with a lower ID never overwrites it."""
    return Monitor(get_latest_stages(stage_log), VERSION_KEYS)


def shadow_comparison(
    events: DataFrame, deployed: LinearModel, candidate: LinearModel
) -> Monitor:
    """Count events and each model's correct predictions per (deployed, candidate) prediction pair."""
    keys = ["deployed_prediction", "candidate_prediction"]
    counts = (
        with_example_fields(events)
        .select(
            "label", make_multi_predict_udf([deployed, candidate])("img").alias("pair")
        )
        .filter("pair IS NOT NULL")
        .groupBy(
            *(
                F.expr(f"float(pair[{index}]) AS {key}")
                for index, key in enumerate(keys)
            )
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(label) AS n_labelled"),
            F.expr("count_if(label = pair[0]) AS n_deployed_right"),
            F.expr("count_if(label = pair[1]) AS n_candidate_right"),
        )
    )
    return Monitor(counts, keys)


def live_precision(events: DataFrame, model: LinearModel) -> Monitor:
    """Track the model's macro precision per scope on labelled events."""
    return PrecisionMonitor(
        confusion_counts(_score_valid_events(events, model), ["scope_name"]),
        ["scope_name"],
    )


def hourly_accuracy(events: DataFrame, model: LinearModel) -> Monitor:
    """Track the model's hourly accuracy by ``sent_at``, falling back to ``stored_at`` when it is null."""
    counts = (
        _score_valid_events(events, model)
        .groupBy(hour_start(F.coalesce("sent_at", "stored_at")).alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(label) AS n_labelled"),
            F.expr("count_if(label = prediction) AS n_correct"),
        )
    )
    return Monitor(
        counts.withColumn("accuracy", F.try_divide("n_correct", "n_labelled")),
        ["hour_start"],
    )


def prediction_drift(
    events: DataFrame, model: LinearModel, training: DataFrame
) -> Monitor:
    """Track the daily population stability index (PSI) between the prediction and training label distributions.

    Both distributions use add-one smoothing, so the PSI stays finite when a class is absent.
    """
    labels = model.labels.tolist()
    valid_examples = training.filter(
        F.col("label").isin(labels) & is_valid_example(model.width)
    )
    label_counts = dict(valid_examples.groupBy("label").count().collect())
    expected = [
        (label_counts.get(label, 0) + 1) / (sum(label_counts.values()) + len(labels))
        for label in labels
    ]
    observed = ", ".join(
        f"(count_if(prediction = {label}L) + 1) / (count(*) + {len(labels)})"
        for label in labels
    )
    psi_terms = F.zip_with(
        "observed", F.lit(expected), lambda p, q: (p - q) * F.ln(p / q)
    )
    daily_psi = (
        _score_valid_events(events, model)
        .groupBy(F.expr("date(stored_at) AS stored_day"))
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"array({observed}) AS observed"))
        .select(
            "stored_day",
            "n_rows",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
    )
    return Monitor(daily_psi, ["stored_day"])


def pixel_drift(
    events: DataFrame,
    training: DataFrame,
    threshold: float = 0.1,
    width: int = IMAGE_WIDTH,
) -> Monitor:
    """Track weekly pixel means and flag those more than ``threshold`` standard deviations from the training mean."""
    labelled = training.filter("label IS NOT NULL").withColumn(
        "data_set", F.lit("training")
    )
    training_moments = pixel_moments(labelled, "data_set", width)
    baseline = training_moments.selectExpr(
        "pixel_index", "mean AS train_mean", "std AS train_std"
    )
    examples = with_example_fields(events).withColumn(
        "week_start", week_start(F.col("stored_at"))
    )
    weekly_moments = pixel_moments(examples, "week_start", width)
    # Safe to broadcast: the baseline has one row per pixel regardless of training set size.
    drift = weekly_moments.join(
        F.broadcast(materialize(baseline)), "pixel_index", "left"
    ).selectExpr(
        "week_start",
        "pixel_index",
        "n_rows",
        "mean AS stream_mean",
        "train_mean",
        "train_std",
        f"(abs(mean - train_mean) > {threshold}d * train_std) IS TRUE AS drifted",
    )
    return Monitor(drift, ["week_start", "pixel_index"])


def _score_valid_events(events: DataFrame, model: LinearModel) -> DataFrame:
    return with_prediction(with_example_fields(events), model).filter(
        "prediction IS NOT NULL"
    )

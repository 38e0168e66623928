"""Train one model per group, for any number of groups of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from glyphline.defaults import C_VALUE, IMAGE_WIDTH
from glyphline.functions.blocks import (
    BLOCK_SCHEMA,
    SMALL_BATCH_CONF,
    pack_blocks,
    unpack_blocks,
)
from glyphline.functions.matrices import feature_matrix
from glyphline.functions.newton import LossTerms, combine
from glyphline.operators.training import (
    MERGE_FAN_IN,
    FitSpec,
    FitResult,
    FitRun,
    fit_in_memory,
)
from glyphline.session import (
    broadcast_if_small,
    lend_settings,
    materialize,
    get_shuffle_partitions,
)
from glyphline.sources.registry import FIT_SCHEMA

_FIT_FIELDS = {"model_name": pa.string(), "c_value": pa.float64()}
_FIT_KEYS = list(_FIT_FIELDS)
_SHARD_KEYS = [*_FIT_KEYS, "shard"]
_TERMS_SCHEMA = pa.schema(_FIT_FIELDS | {"shard": pa.int32(), "terms": pa.binary()})
# A running fit stores a ``FitRun`` as state plus a ``TrialPoint``; a finished one a ``FitResult`` and a null trial.
_STATE_SCHEMA = pa.schema(
    _FIT_FIELDS | {"n_shards": pa.int32(), "trial": pa.binary(), "state": pa.binary()}
)


def fit_per_model(
    examples: DataFrame,
    c_value: float | Column = C_VALUE,
    width: int = IMAGE_WIDTH,
    max_task_rows: int = 20_000,
) -> DataFrame:
    """Fit a model for each ``model_name`` and C group with at least two labels, and return ``FIT_SCHEMA`` rows.

    Groups are counted first. A group of at most ``max_task_rows`` rows is fitted in a single task, with no further
    pass. Larger groups are split into shards of about that size by hashing ``row_id``. A fit that does not converge
    does not affect the others: it produces a single row with null class and weights.
    """
    labelled = examples.where("label IS NOT NULL").withColumn(
        "c_value", F.lit(c_value).cast("double")
    )
    labelled = labelled.select(*_FIT_KEYS, "row_id", "label", "img")
    shard_counts = labelled.groupBy(*_FIT_KEYS).agg(
        F.expr(f"int(ceil(count(*) / {max_task_rows})) AS n_shards")
    )
    large_groups = broadcast_if_small(shard_counts.where("n_shards > 1"))
    output_schema = to_arrow_schema(StructType.fromDDL(FIT_SCHEMA))

    def to_arrow_table(model_name: str, result: FitResult | None) -> pa.Table:
        if result and not result.converged:
            return pa.Table.from_pylist(
                [{"model_name": model_name, "c_value": result.c_value}], output_schema
            )
        class_rows = result.rows(model_name) if result else []
        return pa.Table.from_pylist(
            [dict(zip(output_schema.names, row)) for row in class_rows], output_schema
        )

    def fit_small_group(group: pa.Table) -> pa.Table:
        (model_name, group_c_value), (features, is_valid) = _get_fit_key(
            group
        ), feature_matrix(group["img"], width)
        return to_arrow_table(
            model_name,
            fit_in_memory(features, group["label"].to_numpy()[is_valid], group_c_value),
        )

    def deserialize_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from to_arrow_table(
                row["model_name"], cloudpickle.loads(row["state"])
            ).to_batches()

    # Fix the partition count: these tasks are compute-heavy for their input size, which AQE does not account for.
    small_fits = (
        labelled.join(large_groups, _FIT_KEYS, "left_anti")
        .repartition(get_shuffle_partitions(examples.sparkSession), *_FIT_KEYS)
        .groupBy(*_FIT_KEYS)
        .applyInArrow(fit_small_group, FIT_SCHEMA)
    )
    if large_groups.isEmpty():
        return small_fits
    with lend_settings(examples.sparkSession, SMALL_BATCH_CONF):
        final_states = _fit_sharded(labelled.join(large_groups, _FIT_KEYS), width)
    return small_fits.unionByName(
        final_states.mapInArrow(deserialize_results, FIT_SCHEMA)
    )


def _fit_sharded(examples: DataFrame, width: int) -> DataFrame:
    """Iterate all sharded fits together until each has finished, and return their final states.

    The state table is materialized after every pass. Only trial points are shuffled to join the cached shards.
    Shards and loss terms are processed batch by batch, so worker memory does not grow with their number.
    """

    def pack_shard(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shard:
            blocks = pack_blocks(pa.table(batch), width)
            for name in _FIT_KEYS:
                blocks = blocks.append_column(
                    name, pa.repeat(batch[name][0], len(blocks))
                )
            yield from blocks.to_batches()

    def init_fit_state(class_counts: pa.Table) -> pa.Table:
        class_sizes = dict(
            zip(class_counts["label"].to_pylist(), class_counts["n_rows"].to_pylist())
        )
        run = FitRun.begin(FitSpec(_first(class_counts, "c_value")), class_sizes, width)
        n_shards = max(class_counts["last_shard"].to_pylist()) + 1
        return (
            _build_state_row(_get_fit_key(class_counts), n_shards, run)
            if run
            else _STATE_SCHEMA.empty_table()
        )

    blocks = (
        examples.withColumn("shard", F.expr("int(pmod(xxhash64(row_id), n_shards))"))
        .selectExpr(*_SHARD_KEYS, "0L AS part", "label", "img AS features")
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(pack_shard, f"{BLOCK_SCHEMA}, model_name string, c_value double")
        .repartition(get_shuffle_partitions(examples.sparkSession), *_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS)
        .persist()
    )
    try:
        states = materialize(
            blocks.select(*_SHARD_KEYS, F.explode("labels").alias("label"))
            .groupBy(*_FIT_KEYS, "label")
            .agg(F.count("*").alias("n_rows"), F.max("shard").alias("last_shard"))
            .groupBy(*_FIT_KEYS)
            .applyInArrow(init_fit_state, from_arrow_schema(_STATE_SCHEMA))
        )
        while (
            max_shards := states.where("trial IS NOT NULL")
            .agg(F.max("n_shards"))
            .first()[0]
        ):
            terms = _measure(blocks, states, max_shards, width)
            states_and_terms = states.unionByName(
                terms, allowMissingColumns=True
            ).groupBy(*_FIT_KEYS)
            states = materialize(
                states_and_terms.applyInArrow(
                    _advance_fit_state, from_arrow_schema(_STATE_SCHEMA)
                )
            )
    finally:
        blocks.unpersist()
    return states


def _measure(
    blocks: DataFrame, states: DataFrame, max_shards: int, width: int
) -> DataFrame:
    """Compute each running fit's loss terms per shard, and tree-aggregate them to at most ``MERGE_FAN_IN`` rows."""

    def compute_shard_terms(
        shard: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(shard)
        trial = cloudpickle.loads(_first(first_batch, "trial"))
        yield _build_terms_row(
            first_batch,
            reduce(
                combine,
                map(trial.measure, unpack_blocks(chain([first_batch], shard), width)),
            ),
        )

    def merge_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        yield _build_terms_row(
            first_batch,
            reduce(_accumulate_loss_terms, chain([first_batch], batches), None),
        )

    grouped_shards = blocks.join(
        _replicate_trials_to_shards(states, max_shards).hint("merge"), _SHARD_KEYS
    ).groupBy(*_SHARD_KEYS)
    terms = grouped_shards.applyInArrow(
        compute_shard_terms, from_arrow_schema(_TERMS_SCHEMA)
    )
    while max_shards > MERGE_FAN_IN:
        max_shards = math.ceil(max_shards / MERGE_FAN_IN)
        grouped_terms = terms.withColumn("shard", F.col("shard") % max_shards).groupBy(
            *_SHARD_KEYS
        )
        terms = grouped_terms.applyInArrow(
            merge_terms, from_arrow_schema(_TERMS_SCHEMA)
        )
    return terms


def _replicate_trials_to_shards(states: DataFrame, max_shards: int) -> DataFrame:
    """Replicate each running fit's trial point per shard. Large fan-outs are spread across tasks in two stages."""
    step = math.isqrt(max_shards)
    shard_ranges = states.where("trial IS NOT NULL").selectExpr(
        *_FIT_KEYS,
        "trial",
        "n_shards",
        f"explode(sequence(0, n_shards - 1, {step})) AS start",
    )
    if max_shards > MERGE_FAN_IN:
        shard_ranges = shard_ranges.repartition(
            get_shuffle_partitions(states.sparkSession), *_FIT_KEYS, "start"
        )
    return shard_ranges.selectExpr(
        *_FIT_KEYS,
        "trial",
        f"explode(sequence(start, least(start + {step}, n_shards) - 1)) AS shard",
    )


def _advance_fit_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a fit's next state from its current state and loss terms, which may arrive in any order."""
    state = total = None
    for batch in batches:
        total = _accumulate_loss_terms(total, batch)
        if len(
            state_rows := batch.select(_STATE_SCHEMA.names).filter(
                batch["state"].is_valid()
            )
        ):
            state = state_rows
    if _first(state, "trial") is None:
        yield state
        return
    run = cloudpickle.loads(_first(state, "state"))
    run.descent.advance(total)
    yield from _build_state_row(
        _get_fit_key(state), _first(state, "n_shards"), run
    ).to_batches()


def _build_state_row(key: tuple, n_shards: int, run: FitRun) -> pa.Table:
    trial, state = (
        (None, run.result())
        if run.descent.done
        else (cloudpickle.dumps(run.trial()), run)
    )
    return pa.table(
        [[value] for value in (*key, n_shards, trial, cloudpickle.dumps(state))],
        schema=_STATE_SCHEMA,
    )


def _build_terms_row(shard: pa.RecordBatch, terms: LossTerms) -> pa.RecordBatch:
    return pa.record_batch(
        [*([_first(shard, key)] for key in _SHARD_KEYS), [cloudpickle.dumps(terms)]],
        schema=_TERMS_SCHEMA,
    )


def _accumulate_loss_terms(
    total: LossTerms | None, batch: pa.RecordBatch
) -> LossTerms | None:
    for terms in (
        cloudpickle.loads(serialized.as_buffer())
        for serialized in batch["terms"]
        if serialized.is_valid
    ):
        total = combine(total, terms) if total else terms
    return total


def _get_fit_key(group: pa.Table | pa.RecordBatch) -> tuple:
    return tuple(_first(group, name) for name in _FIT_KEYS)


def _first(group: pa.Table | pa.RecordBatch, column: str):
    return group[column][0].as_py()

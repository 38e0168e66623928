"""Distributed L1-penalised softmax regression.

Examples are parsed once into cached numeric blocks. Each pass sums the loss, gradient and curvature
per task, merges them by tree aggregation, and takes one Newton step per model. Multiple models share
each pass, which keeps cross-validation and regularisation search cheap. MLlib's
``LogisticRegression`` reaches the same objective, but needs about four times as many passes, trains
one model at a time, and does not support warm starts.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphline.defaults import C_VALUE, IMAGE_WIDTH, MAX_CLASSES
from glyphline.functions.blocks import (
    BLOCK_ROWS,
    BLOCK_SCHEMA,
    SMALL_BATCH_CONF,
    Block,
    pack_blocks,
    unpack_blocks,
)
from glyphline.functions.linear import LinearModel, confusion_cells
from glyphline.functions.newton import (
    Curvature,
    NewtonSolver,
    LossTerms,
    combine,
    measure,
)
from glyphline.operators.metrics import macro_precision
from glyphline.session import collect_bounded, lend_settings, get_shuffle_partitions

MERGE_FAN_IN = 64

_TERMS_SCHEMA = "fit bigint, task bigint, terms binary"
_LANES = 8
_LONG_TASK_ROWS = 500_000
_COLLECTED_BYTES = 48 << 20
# Memory limit for the curvature of all fits in one pass: about 1,700 classes of 196 pixels.
_MAX_PASS_BYTES = 256 << 20


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class FitSpec:
    """Training settings for one model: C, the data parts to train on (all if None) and an optional warm start."""

    c_value: float = C_VALUE
    parts: Collection[int] | None = None
    start: LinearModel | None = None


@dataclass(frozen=True, eq=False)
class FitResult:
    """The best coefficients of a fit, its row count per class, and its best and initial objective values."""

    model: LinearModel
    class_sizes: np.ndarray
    c_value: float
    objective: float
    start_objective: float
    passes: int
    converged: bool

    def rows(self, model_name: str) -> list[tuple]:
        """Return one row per class in the registry's ``FIT_SCHEMA``."""
        columns = (
            self.model.labels,
            self.class_sizes,
            self.model.intercepts,
            self.model.weights,
        )
        class_rows = zip(*(column.tolist() for column in columns))
        return [
            (model_name, *values, self.objective, self.c_value) for values in class_rows
        ]


class TrialPoint(NamedTuple):
    """The state a task needs to evaluate a fit in one pass."""

    coefficients: np.ndarray
    with_curvature: bool
    limit: float
    labels: np.ndarray
    parts: list[int] | None

    @property
    def result_bytes(self) -> int:
        return self.coefficients.nbytes * (
            self.coefficients.shape[1] // 2 if self.with_curvature else 1
        )

    def measure(self, block: Block) -> LossTerms | None:
        """Compute the loss terms over this fit's rows in the block, or return None if there are none."""
        row_selector = (
            slice(None) if self.parts is None else np.isin(block.parts, self.parts)
        )
        class_indices = np.searchsorted(self.labels, block.labels[row_selector])
        if not len(class_indices):
            return None
        return measure(
            self.coefficients,
            block.features[row_selector],
            class_indices,
            self.with_curvature,
            self.limit,
        )


class FitRun(NamedTuple):
    """The state of a fit in progress."""

    descent: NewtonSolver
    labels: np.ndarray
    class_sizes: np.ndarray
    parts: list[int] | None

    @classmethod
    def begin(
        cls, fit: FitSpec, class_sizes: Mapping[int, int], width: int
    ) -> FitRun | None:
        """Initialise a fit from its row count per label. Return None if there are fewer than two labels."""
        if len(class_sizes) < 2:
            return None
        labels = sorted(
            {*class_sizes, *(fit.start.labels.tolist() if fit.start else ())}
        )
        sizes = np.array([class_sizes.get(label, 0) for label in labels])
        initial_coefs = None
        if warm_start := fit.start:
            initial_coefs = np.zeros((len(labels), width + 1))
            initial_coefs[np.searchsorted(labels, warm_start.labels)] = np.column_stack(
                [warm_start.weights, warm_start.intercepts]
            )
        parts = None if fit.parts is None else list(fit.parts)
        return cls(
            NewtonSolver(fit.c_value, sizes, width, initial_coefs),
            np.array(labels),
            sizes,
            parts,
        )

    def trial(self) -> TrialPoint:
        return TrialPoint(
            self.descent.trial,
            self.descent.wants_curvature,
            self.descent.limit,
            self.labels,
            self.parts,
        )

    def result(self) -> FitResult:
        solver = self.descent
        model = LinearModel(self.labels, solver.best[:, -1], solver.best[:, :-1].copy())
        progress = (
            solver.objective,
            solver.start_objective,
            solver.passes,
            solver.converged,
        )
        return FitResult(model, self.class_sizes, solver.c_value, *progress)


class TrainingSet:
    """Valid examples, cached for repeated passes. Use as a context manager to unpersist the cache on exit.

    ``features`` names a column of packed images or numeric arrays. ``part`` assigns rows to
    numbered parts, such as folds or weeks, so that each fit can train on a subset.
    """

    def __init__(
        self,
        examples: DataFrame,
        part: Column | None = None,
        features: str = "img",
        width: int = IMAGE_WIDTH,
    ):
        self.width = width
        n_shards = get_shuffle_partitions(examples.sparkSession)
        # Spread each input partition over a few shards by content hash, so that task retries are deterministic.
        shard_offset = f"pmod(xxhash64(features), {_LANES}) * {n_shards} div {_LANES}"
        labelled_df = examples.select(
            (F.lit(0) if part is None else part).cast("bigint").alias("part"),
            F.col("label").cast("bigint"),
            F.col(features).alias("features"),
        ).filter("part IS NOT NULL AND label IS NOT NULL")

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pack_blocks(pa.table(batch), width).to_batches()

        self._cache = (
            labelled_df.withColumn(
                "shard",
                F.expr(f"int((spark_partition_id() + {shard_offset}) % {n_shards})"),
            )
            .mapInArrow(pack_batches, BLOCK_SCHEMA)
            .repartitionById(n_shards, "shard")
            .persist()
        )
        grouped = self._cache.selectExpr(
            "inline(arrays_zip(parts, labels)) AS (part, label)"
        ).groupBy("part", "label")
        self._sizes = collect_bounded(
            grouped.count(), MAX_CLASSES, "combinations of part and label"
        )

        # Every task returns a curvature matrix per pass, so use one task per core unless tasks would run too long.
        n_rows = self.class_sizes().total()
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            2,
            min(
                math.ceil(n_rows / BLOCK_ROWS),
                max(n_cores, n_rows // _LONG_TASK_ROWS),
                n_shards,
            ),
        )
        self._blocks = self._cache.coalesce(self._tasks)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info) -> None:
        self._cache.unpersist()

    @property
    def parts(self) -> list[int]:
        """The sorted ids of the parts that contain valid rows."""
        return sorted({row.part for row in self._sizes})

    def class_sizes(self, parts: Collection[int] | None = None) -> Counter[int]:
        """Count the valid rows per label in the given parts, or in all parts if None."""
        sizes: Counter[int] = Counter()
        for part, label, count in self._sizes:
            if parts is None or part in parts:
                sizes[label] += count
        return sizes

    def fit(
        self,
        specs: Sequence[FitSpec],
        on_pass: Callable[[FitResult], None] | None = None,
    ) -> list[FitResult | None]:
        """Train the models in shared passes. The result is None for a fit whose rows have fewer than two labels.

        Calls ``on_pass`` for each active fit after every pass. Raises ``ConvergenceError`` if a fit does not converge.
        """
        runs = [
            FitRun.begin(spec, self.class_sizes(spec.parts), self.width)
            for spec in specs
        ]
        while active_runs := _select_runs_for_pass(
            [run for run in runs if run and not run.descent.done]
        ):
            for run, terms in zip(active_runs, self._measure(active_runs)):
                run.descent.advance(terms)
                if run.descent.done and not run.descent.converged:
                    raise ConvergenceError(
                        f"No minimum after {run.descent.passes} passes with C = {run.descent.c_value}."
                    )
                if on_pass:
                    on_pass(run.result())
        return [run.result() if run else None for run in runs]

    def macro_precisions(
        self, eval_pairs: Sequence[tuple[LinearModel, int]]
    ) -> list[float | None]:
        """Compute the macro precision of each ``(model, part)`` pair in one pass. An empty part gives None."""
        width = self.width
        columns = ["test", "label", "prediction", "n_rows"]

        def compute_confusion(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for parts, labels, features in unpack_blocks(batches, width):
                for index, (model, part) in enumerate(eval_pairs):
                    cells = confusion_cells(
                        model, features[parts == part], labels[parts == part]
                    )
                    yield pa.record_batch(
                        [np.full(len(cells[0]), index), *cells], columns
                    )

        confusion = self._blocks.mapInArrow(
            compute_confusion, ", ".join(f"{name} bigint" for name in columns)
        )
        with lend_settings(confusion.sparkSession, SMALL_BATCH_CONF):
            scores = (
                dict(
                    macro_precision(confusion, ["test"])
                    .select("test", "score")
                    .collect()
                )
                if eval_pairs
                else {}
            )
        return [scores.get(index) for index in range(len(eval_pairs))]

    def _measure(self, runs: Sequence[FitRun]) -> list[LossTerms]:
        """Compute each run's loss terms at its trial coefficients in one pass over the data."""
        width = self.width
        trials = [run.trial() for run in runs]

        def evaluate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple, LossTerms]]:
            partition_id = TaskContext.get().partitionId()
            for block in unpack_blocks(batches, width):
                for index, trial in enumerate(trials):
                    if terms := trial.measure(block):
                        yield (index, partition_id), terms

        partials = self._blocks.mapInArrow(
            lambda batches: _serialize_terms(evaluate_blocks(batches)), _TERMS_SCHEMA
        )
        n_tasks = self._tasks
        bytes_per_task = sum(trial.result_bytes for trial in trials)
        while n_tasks > 2 and n_tasks * bytes_per_task > _COLLECTED_BYTES:
            n_tasks = math.ceil(n_tasks / MERGE_FAN_IN)
            merge_partition_id = F.expr(f"int(fit * {n_tasks} + task)")
            partials = (
                partials.withColumn("task", F.col("task") % n_tasks)
                .repartitionById(
                    min(n_tasks * len(runs), self._tasks), merge_partition_id
                )
                .mapInArrow(
                    lambda batches: _serialize_terms(_deserialize_terms(batches)),
                    _TERMS_SCHEMA,
                )
            )
        with lend_settings(partials.sparkSession, SMALL_BATCH_CONF):
            collected_batches = partials.toArrow().to_batches()
        totals = _sum_terms_by_key(
            (index, terms)
            for (index, _), terms in _deserialize_terms(collected_batches)
        )
        return [totals[index] for index in range(len(runs))]


def fit_in_memory(
    features: np.ndarray, labels: np.ndarray, c_value: float
) -> FitResult | None:
    """Run the same solver on in-memory rows within one task. Convergence is reported by the result's ``converged``."""
    run = FitRun.begin(FitSpec(c_value), Counter(labels.tolist()), features.shape[1])
    while run and not run.descent.done:
        run.descent.advance(
            run.trial().measure(Block(np.zeros_like(labels), labels, features))
        )
    return run.result() if run else None


def _select_runs_for_pass(runs: Sequence[FitRun]) -> Sequence[FitRun]:
    """Return the leading runs whose loss terms fit within the memory limit. The rest are deferred to later passes."""
    n_runs = np.searchsorted(
        np.cumsum([run.trial().result_bytes for run in runs]),
        _MAX_PASS_BYTES,
        side="right",
    )
    if runs and not n_runs:
        raise ValueError(
            f"A fit of {len(runs[0].labels)} classes is too large. Are there stray labels?"
        )
    return runs[:n_runs]


def _sum_terms_by_key[K](
    keyed_terms: Iterable[tuple[K, LossTerms]],
) -> dict[K, LossTerms]:
    totals = {}
    for key, terms in keyed_terms:
        totals[key] = combine(totals[key], terms) if key in totals else terms
    return totals


def _serialize_terms(
    keyed_terms: Iterable[tuple[tuple, LossTerms]],
) -> Iterator[pa.RecordBatch]:
    """Sum the loss terms by fit and task, and serialize each total as one row."""
    for (fit, task), (*sums, curvature) in _sum_terms_by_key(keyed_terms).items():
        serialized = pickle.dumps((sums, tuple(curvature or ())), protocol=5)
        yield pa.record_batch({"fit": [fit], "task": [task], "terms": [serialized]})


def _deserialize_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, LossTerms]]:
    for batch in batches:
        for fit, task, serialized in zip(*batch.columns):
            sums, curvature = pickle.loads(serialized.as_buffer())
            yield (fit.as_py(), task.as_py()), LossTerms(
                *sums, Curvature(*curvature) if curvature else None
            )

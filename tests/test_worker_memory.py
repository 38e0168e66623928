"""Tests that a Python worker's peak memory does not grow with partition or group size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from glyphline.functions import blocks, linear, matrices
from glyphline.operators import group_training, training
from glyphline.plans import loading
from tests import helpers


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_parsing_peak_memory_is_close_to_output_size():
    features, _ = helpers.make_blobs(500, width=196)
    imgs = pa.array([*map(helpers.packed, features), None, "1 2"] * 40)
    (matrix, valid_mask), peak_bytes = measure_peak_memory(
        lambda: matrices.feature_matrix(imgs, 196)
    )
    assert (
        np.array_equal(matrix, np.tile(features, (40, 1)))
        and valid_mask.tolist() == ([True] * 500 + [False] * 2) * 40
    )
    assert peak_bytes < 1.5 * matrix.nbytes


def test_shard_terms_are_aggregated_incrementally():
    (features, labels), n_shards = helpers.make_blobs(60, width=196), 64
    run = training.FitRun.begin(
        training.FitSpec(0.01),
        {label: n_shards * sum(labels == label) for label in (0, 2, 5)},
        196,
    )
    terms = run.trial().measure(blocks.Block(labels * 0, labels, features))
    state = group_training._build_state_row(("a", 0.01), n_shards, run)
    schema = state.schema.append(pa.field("terms", pa.binary()))
    serialized_terms = cloudpickle.dumps(terms)
    terms_rows = [{"terms": serialized_terms}] * (n_shards // 2)
    batches = (
        pa.RecordBatch.from_pylist([row], schema)
        for row in [*terms_rows, *state.to_pylist(), *terms_rows]
    )
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def iter_batches_tracking_memory():
        for batch in batches:
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
            yield batch

    [next_state] = group_training._advance_fit_state(iter_batches_tracking_memory())
    solver = cloudpickle.loads(next_state["state"][0].as_py()).descent
    assert solver.passes == 1 and solver.objective == pytest.approx(
        0.01 * n_shards * terms.loss
    )
    assert max(allocated_bytes) < 4 * len(serialized_terms)


def test_training_passes_read_large_partitions_in_bounded_batches(spark, monkeypatch):
    original_unpack = training.unpack_blocks

    def check_batch_size(batch):
        if batch.nbytes > 2 << 20:
            raise MemoryError(f"Got a batch of {batch.nbytes} bytes.")
        return batch

    monkeypatch.setattr(
        training,
        "unpack_blocks",
        lambda batches, width: original_unpack(map(check_batch_size, batches), width),
    )
    examples_df = spark.range(200_000).selectExpr(
        "id % 2 AS label", "array_repeat(id % 2 * 99 + id % 97, 50) AS img"
    )
    original_conf = spark.conf.getAll
    with training.TrainingSet(examples_df, width=50) as training_set:
        [fitted] = training_set.fit([training.FitSpec(1e-5)])
        assert training_set.macro_precisions([(fitted.model, 0)]) == [1.0]
    assert (
        fitted.class_sizes.tolist() == [100_000, 100_000]
        and spark.conf.getAll == original_conf
    )


def test_scoring_uses_bounded_chunks_and_preserves_row_alignment(spark):
    def get_first_pixels(features):
        if len(features) > 1_000:
            raise MemoryError(f"Got {len(features)} rows at once.")
        return pa.array(features[:, 0])

    images_df = spark.range(0, 3_500, 1, 1).selectExpr(
        "id", "if(id BETWEEN 900 AND 2100, NULL, id || ' 0') AS img"
    )
    scored_df = images_df.select(
        "id", linear._make_image_udf(get_first_pixels, 2, "double")("img")
    )
    assert scored_df.collect() == [
        (n, None if 900 <= n <= 2_100 else n) for n in range(3_500)
    ]


def test_loading_uses_bounded_chunks_and_preserves_row_order(
    spark, tmp_path, monkeypatch
):
    original_parsed_images = loading.parsed_images

    def parsed_images_with_row_limit(features):
        if len(features) > 1_000:
            raise MemoryError(f"Got {len(features)} rows at once.")
        return original_parsed_images(features)

    monkeypatch.setattr(loading, "parsed_images", parsed_images_with_row_limit)
    valid_ids = [n for n in range(3_500) if not 900 <= n <= 2_100]
    lines = "".join(
        "7,1\n" if 900 <= n <= 2_100 else f"7,{n} 0\n" for n in range(3_500)
    )
    source = helpers.write_files(tmp_path / "in", {"a.csv": f"label,img\n{lines}"})
    arrow_table = (
        loading.load_examples(spark, source, f"{tmp_path}/rejected", width=2)
        .orderBy("place")
        .toArrow()
    )
    assert matrices.feature_matrix(arrow_table["img"], 2)[0][:, 0].tolist() == valid_ids
    assert arrow_table["place_in_label"].to_pylist() == list(range(len(valid_ids)))

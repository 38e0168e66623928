"""Tests for file ingestion and dataset writing. The malformed lines and archives are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from glyphline.functions.matrices import feature_matrix
from glyphline.operators.folds import with_fold_in_file_order
from glyphline.plans import loading, preparation
from glyphline.queries import features
from glyphline.session import lend_settings, create_local_df
from glyphline.sources import archives
from glyphline.sources.catalog import SCHEMAS
from glyphline.sources.files import (
    validate_headed_lines,
    read_headers,
    read_lines,
    read_typed_csv,
)
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.helpers import SimulatedCrash, interrupt, write_files
from tests.odd_tables import archive


def test_read_lines_splits_only_on_lf_crlf_or_cr(spark, tmp_path):
    source = write_files(
        tmp_path,
        {
            "a.txt": "\ufeffone\r\n two \r\rthree\u2028\x0b\n",
            "deep/b.txt": "\nlast",
            "c.txt": "",
        },
    )
    lines = [row.line_text for row in sorted(read_lines(spark, source).collect())]
    assert lines == ["one", " two ", "", "three\u2028\x0b", "", "last"]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "plain.csv": 'label,img\n1,a\nlabel,img\n,""\nseven,b\n2\n3,"c\n',
        "other.csv": ',"img",label\n0,"d,""e""",4.0\n',
        "headerless.csv": "5,f\n6,g\n",
    }
    loaded_df = loading.load_headed_csv(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "rejected")
    )
    assert_same_rows(
        loaded_df.select("label", "img").collect(),
        [(1.0, "a"), (None, None), (4.0, 'd,"e"')],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected/*")
        .select("line_text", "reason")
        .collect(),
        [
            ("seven,b", "bad_label"),
            ("2", "field_count"),
            ('3,"c', "bad_quoting"),
            ("5,f", "bad_header"),
            ("6,g", "bad_header"),
        ],
    )


def test_stored_line_with_smallest_id_is_used_as_header(spark):
    lines = [
        (9, "a", "x,1"),
        (-4, "a", "img,label"),
        (1, "b", "2,y"),
        (2, "b", "label,img"),
    ]
    validated_df = validate_headed_lines(
        create_local_df(spark, lines, SCHEMAS["packed_lines"])
    )
    assert validated_df.filter("verdict = 'ok'").select(
        "line_id", "label", "img"
    ).collect() == [(9, "1", "x")]


def test_load_wide_csv_preserves_cell_positions(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.csv": '7,1,NA,"3"\n,5\n\n1,2,3,4,5\n1,x\n'}
    )
    loaded_df = loading.load_wide_csv(
        spark, source, str(tmp_path / "rejected"), width=3
    ).drop("file_path")
    assert_same_rows(
        loaded_df.collect(), [(7.0, [1.0, None, 3.0], 1), (None, [5.0, None, None], 2)]
    )
    reasons_df = spark.read.parquet(f"{tmp_path}/rejected/*").select("reason")
    assert_same_rows(reasons_df.collect(), [("too_many_cells",), ("bad_cell",)])


@pytest.mark.parametrize("few_files", [1, 2])
def test_examples_keep_file_order_when_files_are_split_across_tasks(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr("glyphline.sources.files.BROADCAST_ROWS", few_files)
    labels = (
        np.random.default_rng(0)
        .choice([9, 4, 0, 7], 600, p=[0.6, 0.3, 0.095, 0.005])
        .tolist()
    )

    def make_csv(start: int) -> str:
        return "img,label\n" + "".join(
            f"{n} 2,{labels[n]}\n1,{labels[n]}\n" for n in range(start, start + 300)
        )

    files = {
        "b.csv": make_csv(300) + f"1 2,2.5\n1 2,\n600 2,6e2\n601 2,{2**63 - 1}\n",
        "a.csv": make_csv(0),
    }
    with lend_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        examples = loading.load_examples(
            spark, write_files(tmp_path / "in", files), f"{tmp_path}/rejected", width=2
        )
    table = (
        with_fold_in_file_order(examples)
        .orderBy("file_path", "split", "place")
        .toArrow()
    )
    assert (
        table["label"].to_pylist() == [*labels, 600, 2**63 - 1]
        and len(table["split"].unique()) > 3
    )
    assert feature_matrix(table["img"], 2)[0].tolist() == [[n, 2] for n in range(602)]
    assert (
        table["fold"].to_pylist()
        == brute_force.assign_stratified_folds(table["label"].to_numpy()).tolist()
    )
    reason_counts = Counter(
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/rejected/current").collect()
    )
    assert reason_counts == {"wrong_width": 600, "bad_label": 1, "missing_label": 1}


def test_read_headers_skips_later_file_splits(spark, tmp_path):
    files = {
        "long one.csv": "\ufefflabel,img\r" + "1,2\n" * 50_000,
        "wide.csv": "x" * 9000,
        "zipped.csv.gz": gzip.compress(b"img,label\n2,1\n"),
    }
    source = write_files(tmp_path, files)
    tracker = spark.sparkContext.statusTracker()
    prior_jobs = set(tracker.getJobIdsForGroup())
    with lend_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        headers = dict(read_headers(spark, source).collect())
    stages = (
        stage
        for job in set(tracker.getJobIdsForGroup()) - prior_jobs
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert sum(tracker.getStageInfo(stage).numTasks for stage in stages) < 10
    paths = sorted(
        row.file_path
        for row in read_lines(spark, source).select("file_path").distinct().collect()
    )
    assert [headers[path] for path in paths] == ["label,img", "x" * 9000, "img,label"]


def test_rerun_replaces_packed_files_only_on_success(spark, tmp_path, monkeypatch):
    def pack(name: str, content: str) -> str:
        return preparation.pack_wide_files(
            spark,
            write_files(tmp_path / name, {"a.csv": content}),
            f"{tmp_path}/out",
            3,
        )

    def read_current_lines() -> list[str]:
        return [
            row.value
            for row in spark.read.text(f"{tmp_path}/out/current/packed").collect()
        ]

    snapshot_path = pack("first", '7,0,255,3\n,5,NaN,"9.0"\n1\nlabel,a,b,c\n')
    assert read_current_lines() == ["label,img", "7,0 255 3", ",5 9.0", '1,""']
    assert (
        spark.read.parquet(f"{snapshot_path}/rejected").first().line_text
        == "label,a,b,c"
    )
    pack("second", "2,1,1,1\n")
    monkeypatch.setattr(preparation, "write_csv", interrupt)
    with pytest.raises(SimulatedCrash):
        pack("third", "3,1,1,1\n")
    assert read_current_lines() == ["label,img", "2,1 1 1"]
    assert (
        spark.read.csv(
            f"{tmp_path}/out",
            header=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
        ).count()
        == 1
    )


def test_scan_array_archive_matches_numpy(spark, odd_dir):
    expected = [
        (row["archive_path"], *image)
        for row in brute_force.read_rows(odd_dir, "array_archives")
        for image in brute_force.archive_images(row["archive_bytes"])
    ]
    assert_same_rows(features.scan_array_archive(spark, odd_dir).collect(), expected)


def test_convert_archives_partitions_by_split_and_records_rejections(spark, tmp_path):
    images = np.asfortranarray(np.arange(8).reshape(2, 2, 2))
    labels = np.array([7, 1, 9])
    valid = archive(x_train=images, y_train=labels, x_extra=images[:1], y_extra=labels)
    invalid = archive(
        x_a=images, x_b=images, y_b=labels[:1], x_c=images.astype(str), y_c=labels
    )
    files = {
        "Good 1%.NPZ": valid,
        "deep/cut.npz": valid[:50],
        "faulty.npz": invalid,
        "empty.npz": b"",
        "notes.txt": "hi",
    }
    source = write_files(tmp_path / "in", files)
    snapshot_path = preparation.convert_archives(spark, source, f"{tmp_path}/out")

    assert sorted(path.name for path in Path(snapshot_path, "csv").glob("split*")) == [
        "split_name=extra",
        "split_name=train",
    ]
    train_df = read_typed_csv(
        spark, f"{tmp_path}/out/current/csv/split_name=train"
    ).select("label", "img")
    assert_same_rows(train_df.collect(), [(7.0, "0 1 2 3"), (1.0, "4 5 6 7")])
    assert_same_rows(
        spark.read.parquet(f"{snapshot_path}/rejected")
        .select("split_name", "reason")
        .collect(),
        [
            *[(None, "unreadable_archive")] * 3,
            ("a", "missing_labels"),
            ("b", "bad_shape"),
            ("c", "not_numeric"),
        ],
    )


@pytest.mark.parametrize("order", "CF")
def test_large_archive_members_are_decompressed_in_batches(monkeypatch, order):
    monkeypatch.setattr(archives, "_VALUES_PER_BATCH", 20)
    images = np.arange(60).reshape(10, 2, 3).astype(">i2", order=order)
    batches = list(
        archives._read_archive_batches("a.npz", archive(x_a=images, y_a=np.arange(12)))
    )
    rows = [
        (row["item_index"], row["label"], row["pixels"])
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert len(batches) == 4 and rows == [
        (n, n, list(range(6 * n, 6 * n + 6))) for n in range(10)
    ]


def test_build_examples_combines_three_input_formats_idempotently(spark, tmp_path):
    wide_dir = write_files(
        tmp_path / "wide", {"a.csv": "7,1,2\n7.0,1,2\n7,1,NA\n,1,2\n7,x,2\n"}
    )
    packed_dir = write_files(
        tmp_path / "packed",
        {"a.csv": "img,label\n3 4,7\n3 4 5,7\n3  4,7\n", "b.csv": "7,3 4\n"},
    )
    content = archive(
        x_a=np.array([[5, 6], [5, np.inf], [np.nan, 6], [5, 6]]),
        y_a=np.array([1, 1, 1, np.nan]),
    )
    archive_dir = write_files(tmp_path / "archives", {"a.npz": content})
    for _ in range(2):
        snapshot_path = preparation.build_examples(
            spark, wide_dir, packed_dir, archive_dir, f"{tmp_path}/out", width=2
        )

    examples = preparation.read_examples(spark, f"{tmp_path}/out")
    expected = [
        ("wide", 7.0, 2, 6.0),
        ("packed", 7.0, 1, 7.0),
        ("archive", 1.0, 1, 11.0),
    ]
    assert_same_rows(
        preparation.compute_reconciliation_totals(examples).collect(), expected
    )
    assert examples.select("row_id").distinct().count() == 4
    assert spark.read.parquet(snapshot_path).filter("verdict != 'ok'").count() == 9

from pathlib import Path
from types import SimpleNamespace

import pytest

from glyphline.operators.lookups import LookupTable
from glyphline.session import (
    brief_scratch,
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    create_scratch_dir,
)
from glyphline.sources.folders import Folder
from glyphline.sources.streams import Scope
from glyphline.sources.tables import UpsertTable
from tests.helpers import SimulatedCrash


def test_read_returns_latest_upsert_before_and_after_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "value string, key int", ["key"], fan_in=2
    )
    expected = {}
    reader = UpsertTable(spark, str(tmp_path), "value string, key int", ["key"])
    for changes in (
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {},
        {1: "d"},
        {1: "d"},
        {3: "e", 4: "f"},
    ):
        snapshot_df, expected_snapshot = table.read(), dict(expected)
        table.upsert(create_local_df(spark, changes.items(), "key int, value string"))
        expected |= changes
        assert sorted(
            (row.key, row.value) for row in reader.read().collect()
        ) == sorted(expected.items())
    assert {row.key: row.value for row in snapshot_df.collect()} == expected_snapshot
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_upsert_write_amplification_is_logarithmic(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key int, value string", ["key"], fan_in=3
    )
    for key in range(18):
        table.upsert(create_local_df(spark, [(key, "a")], "key int, value string"))
    assert (
        table.read().count() == 18
        and spark.read.parquet(f"{tmp_path}/*").count() <= 3 * 18
    )


def test_retry_completes_partial_multi_folder_write(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    df = create_local_df(spark, [(1, "a"), (2, "b")], "id int, route string")

    def fail_on_second_route(route: str) -> Folder:
        if route == "b":
            raise SimulatedCrash
        return folder / route

    with pytest.raises(SimulatedCrash):
        folder.commit_by(df, "route", fail_on_second_route)
    assert [path.name for path in tmp_path.iterdir()] == ["a"]
    folder.commit_by(df, "route", lambda route: folder / route)
    assert sorted(spark.read.parquet(f"{tmp_path}/*").collect()) == [(1,), (2,)]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_stream_names_with_unsafe_or_hidden_paths(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Scope(spark, str(tmp_path), "site").stream(name)


def test_broadcast_and_collect_respect_row_limits(spark):
    def has_broadcast_hint(max_rows: int) -> bool:
        df = broadcast_if_small(spark.range(3), max_rows)
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(3) and not has_broadcast_hint(2)
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_bounded(spark.range(3), 2, "ids")


@pytest.mark.parametrize("max_rows", [1, 9])
def test_lookup_matches_hot_key_once_with_or_without_broadcast(spark, max_rows):
    facts_df = spark.range(0, 60, numPartitions=6).selectExpr(
        "id", "if(id < 3, nullif(id, 0), 9) AS key"
    )
    lookup_df = create_local_df(
        spark, [(1, "one"), (9, "hot"), (5, "unused")], "key bigint, name string"
    )
    joined_rows = (
        LookupTable(lookup_df, ["key"], max_rows, task_rows=15)
        .attach(facts_df, "id != 59")
        .orderBy("id")
        .collect()
    )
    assert [row.name for row in joined_rows] == [None, "one", None, *["hot"] * 56, None]


def test_brief_scratch_removes_only_dirs_created_in_its_context(spark):
    outer_dir = Folder(spark, create_scratch_dir(spark, "earlier"))
    with brief_scratch():
        inner_dir = Folder(spark, create_scratch_dir(spark, "inside"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


def test_scratch_dir_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "rows")

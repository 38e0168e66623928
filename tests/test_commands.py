"""Test the CLI end to end, from file ingestion to printed predictions."""

import json

import pytest

from glyphline import cli
from glyphline.plans.workflow import Workflow
from glyphline.queries.shared_sql import SCORABLE_EVENTS
from glyphline.sources.catalog import read_table
from glyphline.sources.registry import Registry
from glyphline.sources.streams import Scope
from tests.brute_force import assert_is_minimiser
from tests.comparing import run_sql
from tests.helpers import (
    make_blobs,
    make_examples_csv,
    get_logged_stages,
    delete_last_commit,
    packed,
    write_files,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


def test_pipeline_end_to_end(spark, run, tmp_path, capsys):
    features, labels = make_blobs(90)
    wide_csv = "".join(
        f"{label},{packed(row).replace(' ', ',')}\n"
        for label, row in zip(labels, features)
    )
    write_files(tmp_path, {"wide/a.csv": wide_csv + "0,1,NA,3,4\n"})
    data_path = f"{tmp_path}/set/current/packed"
    scope_args = f"--root {tmp_path} --scope site"
    registry_args = f"--registry {tmp_path}/models"

    run(f"pack-wide --source {tmp_path}/wide --output {tmp_path}/set --width 4")
    run(f"ingest {scope_args} --source {data_path} --stream digits")
    with pytest.raises(SystemExit, match="no deployed version"):
        run(f"predict {registry_args} {scope_args} --source digits --target guesses")
    for _ in range(2):
        run(
            f"workflow {registry_args} {scope_args} --training-data {data_path} --validation-data {data_path} --run-id monday "
            "--source digits --target guesses --width 4"
        )

    registry = Registry(spark, f"{tmp_path}/models")
    assert get_logged_stages(registry) == [
        (1, "GENERATED"),
        (1, "VALIDATED"),
        (1, "DEPLOYED"),
    ]
    assert_is_minimiser(registry.fits.read().collect(), features, labels, 0.01)
    assert (
        Scope(spark, str(tmp_path), "site").stream("guesses-rejected").read().count()
        == 1
    )
    capsys.readouterr()
    run(f"print-stream {scope_args} --stream guesses --console")
    predictions = [
        float(json.loads(line)["message"])
        for line in capsys.readouterr().out.splitlines()
    ]
    assert sorted(predictions) == sorted(registry.deployed("main").predict(features))

    run(
        f"trace-lines {scope_args} --source digits --target guesses --output {tmp_path}/trace"
    )
    trace = spark.read.parquet(f"{tmp_path}/trace/current").orderBy("line_no").collect()
    assert [line.outcome for line in trace] == [
        "corrupt",
        *["scored"] * 90,
        "unscorable",
    ]
    assert [line.prediction for line in trace[1:-1]] == registry.deployed(
        "main"
    ).predict(features).tolist()
    for name in ("first", "second"):
        run(
            f"backfill {registry_args} {scope_args} --source digits --table {tmp_path}/{name}"
        )
        assert spark.read.parquet(f"{tmp_path}/{name}/*").count() == 90
        run(
            f"archive-stream {scope_args} --source digits --table {tmp_path}/archive --group {name}"
        )
        assert spark.read.parquet(f"{tmp_path}/archive").count() == 91

    for table in ("accuracy", "another"):
        run(
            f"monitor --name hourly-accuracy {registry_args} {scope_args} --source digits --table {tmp_path}/{table}"
        )
        assert (
            spark.read.parquet(f"{tmp_path}/{table}", recursiveFileLookup=True)
            .first()
            .accuracy
            > 0.8
        )
    with pytest.raises(ValueError, match="kept by a monitor of another"):
        run(
            f"monitor --name hourly-accuracy {registry_args} {scope_args} --source guesses --table {tmp_path}/accuracy"
        )
    run(
        f"monitor --name hourly-accuracy {registry_args} {scope_args} --source digits --table {tmp_path}/accuracy --show"
    )
    assert "hour_start" in capsys.readouterr().out
    run(
        f"query --name deployment_history --data-dir {tmp_path}/models --output {tmp_path}/periods"
    )
    assert spark.read.parquet(f"{tmp_path}/periods").select(
        "model_version", "end_stage"
    ).collect() == [(1, None)]


def test_copied_registry_supports_repair_retraining_and_promotion(
    spark, run, odd_dir, tmp_path, capsys
):
    registry = Registry(spark, str(tmp_path))
    registry_args = f"--registry {tmp_path}"
    run(f"copy-registry --source {odd_dir} {registry_args}")
    assert registry.roles("main") == (4, 2)
    run(f"repair-registry {registry_args} --run-id repair")
    run(
        f"train-warm {registry_args} --table {odd_dir}/train_examples.parquet --run-id warm"
    )
    assert registry.roles("main") == (4, 5)
    run(
        f"validate-all {registry_args} --table {odd_dir}/validation_examples.parquet --run-id nightly --holdout"
    )
    assert registry.deployed("main").version == 5
    run(f"show-report {registry_args}")
    assert (
        capsys.readouterr()
        .out.splitlines()[-1]
        .startswith("generated model version: 5 scores: 0.")
    )
    deployed = [
        row.model_name
        for row in registry.final_stages().filter("final_stage = 'DEPLOYED'").collect()
    ]
    assert len(deployed) == len(set(deployed)) and "unsaved" in deployed
    with pytest.raises(FileExistsError):
        run(f"copy-registry --source {odd_dir} {registry_args}")


def test_stream_commands_end_to_end(spark, run, odd_dir, tmp_path):
    scope = Scope(spark, str(tmp_path), "site")
    scope_args = f"--root {tmp_path} --scope site"
    scope.stream("raw").append(read_table(spark, odd_dir, "example_events"), "all")
    [(n_scorable,)] = run_sql(
        f"SELECT count(DISTINCT event_id) FROM ({SCORABLE_EVENTS})", odd_dir
    ).fetchall()

    run(f"relay {scope_args} --source raw --target once --drop-repeats")
    run(f"divert {scope_args} --source once --clean clean --dead dead")
    run(f"archive-stream {scope_args} --source clean --table {tmp_path}/archive")
    run(
        f"predict --registry {odd_dir} {scope_args} --source clean --target guesses --per-scope"
    )
    run(
        f"backfill --registry {odd_dir} {scope_args} --source raw --table {tmp_path}/predictions"
    )
    for output in ("archive", "predictions", "site/streams/guesses"):
        assert (
            spark.read.parquet(f"{tmp_path}/{output}", recursiveFileLookup=True).count()
            == n_scorable
        )


def test_unknown_query_error_lists_available_queries(run, tmp_path):
    with pytest.raises(SystemExit, match="class_auc"):
        run(f"query --name nothing --data-dir {tmp_path}")


def test_each_trigger_trains_one_version_even_when_replayed(scope, registry, tmp_path):
    data_path = write_files(
        tmp_path / "data", {"a.csv": make_examples_csv(*make_blobs(60))}
    )
    workflow = Workflow(registry, "main", data_path, data_path, width=4)
    group = scope.group("retrain")
    workflow.keep_retraining(group).awaitTermination()
    write_files(
        tmp_path / "data", {"b.csv": make_examples_csv(*make_blobs(40, seed=1))}
    )
    delete_last_commit(group)
    workflow.keep_retraining(group).awaitTermination()
    assert get_logged_stages(registry)[3:] == [
        (2, "GENERATED"),
        (1, "DEPRECATED"),
        (2, "VALIDATED"),
        (2, "DEPLOYED"),
    ]
    assert sum(row.n_rows for row in registry.fits.read().collect()) == 60 + 100

"""Job entry points that take only paths and names.

Streams are stored under ``<root>/<scope>``. A streaming command stops after processing all available data, unless
``keep_running`` is set. A command that takes a ``run_id`` is idempotent for that id.
A reader group tracks a separate offset for each combination of source, target and model.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from glyphline.defaults import (
    C_VALUE,
    GATE_MARGIN,
    IMAGE_WIDTH,
    RETRAIN_INTERVAL,
    SHARED_MODEL,
)
from glyphline.functions.linear import LinearModel
from glyphline.functions.records import TEXT_RECORD
from glyphline.operators import history
from glyphline.plans import (
    bulk_validation,
    preparation,
    replay,
    retraining,
    tracing,
    training,
    validation,
)
from glyphline.plans.workflow import Workflow
from glyphline.queries import evaluation, features, scoring
from glyphline.queries import monitors as monitor_queries
from glyphline.queries import registry as registry_queries
from glyphline.queries import streams as stream_queries
from glyphline.queries import training as training_queries
from glyphline.sources.folders import Folder
from glyphline.sources.registry import Registry, make_model_run_id
from glyphline.sources.streams import Scope
from glyphline.streaming import (
    archive,
    dead_letters,
    learning,
    monitors,
    serving,
    transport,
)

StreamingQueries = list[StreamingQuery]


def pack_wide(
    spark: SparkSession, source: str, output: str, width: int = IMAGE_WIDTH
) -> str:
    """Convert headerless wide CSV files to label,img files at OUTPUT/current/packed."""
    return preparation.pack_wide_files(spark, source, output, width)


def convert_archives(spark: SparkSession, source: str, output: str) -> str:
    """Convert .npz archives to headerless CSV at OUTPUT/current/csv, one directory per split."""
    return preparation.convert_archives(spark, source, output)


def build_examples(
    spark: SparkSession,
    wide: str,
    packed: str,
    archives: str,
    output: str,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Load wide files, packed files and archives into one table, and show reconciliation totals per source."""
    preparation.build_examples(spark, wide, packed, archives, output, width)
    return preparation.compute_reconciliation_totals(
        preparation.read_examples(spark, output)
    )


def ingest(
    spark: SparkSession,
    root: str,
    scope: str,
    source: str,
    stream: str,
    text: bool = False,
    group: str | None = None,
    keep_running: bool = False,
) -> StreamingQueries:
    """Publish records from label,img CSV files to a stream, or raw lines from any files with --text."""
    ingest_fn = transport.ingest_text if text else transport.ingest_csv
    return [
        ingest_fn(
            Scope(spark, root, scope),
            source,
            stream,
            group=group,
            keep_running=keep_running,
        )
    ]


def relay(
    spark: SparkSession,
    root: str,
    scope: str,
    source: str,
    target: str,
    group: str = "group1",
    drop_repeats: bool = False,
    keep_running: bool = False,
) -> StreamingQueries:
    """Copy one stream to another."""
    return [
        transport.relay(
            Scope(spark, root, scope), source, target, group, drop_repeats, keep_running
        )
    ]


def print_stream(
    spark: SparkSession,
    root: str,
    scope: str,
    stream: str,
    group: str = "group2",
    logs: str | None = None,
    keep_running: bool = False,
    console: bool = False,
) -> StreamingQueries:
    """Print every event in a stream to log files, or to the console with --console.

    Files are written to LOGS, which defaults to ROOT/SCOPE/printed/STREAM/GROUP.
    """
    return [
        transport.print_stream(
            Scope(spark, root, scope), stream, group, logs, keep_running, console
        )
    ]


def restore_files(
    spark: SparkSession, root: str, scope: str, stream: str, output: str
) -> str:
    """Reconstruct text files from the lines in a stream, as a table of file chunks at OUTPUT/current."""
    return tracing.restore_files(Scope(spark, root, scope).stream(stream), output)


def trace_lines(
    spark: SparkSession,
    root: str,
    scope: str,
    source: str,
    target: str,
    output: str,
    fields: str = "prediction",
) -> str:
    """Write the outcome of every line ingested into SOURCE and scored into TARGET to OUTPUT/current."""
    namespace = Scope(spark, root, scope)
    sink = serving.PredictionSink(namespace, target, tuple(fields.split(",")))
    trace = tracing.trace_lines(namespace.stream(f"{source}-rejected"), sink)
    return Folder(spark, output).replace(trace.write.parquet).location


def divert(
    spark: SparkSession,
    root: str,
    scope: str,
    source: str,
    clean: str,
    dead: str,
    width: int = IMAGE_WIDTH,
    group: str = "divert",
    keep_running: bool = False,
) -> StreamingQueries:
    """Route scorable events to the CLEAN stream and all others to the dead-letter stream DEAD."""
    namespace = Scope(spark, root, scope)
    events = namespace.stream(source).follow()
    reader = namespace.group(group, keep_running, source=source, target=clean)
    return [
        dead_letters.route_by_scorability(
            events, namespace.stream(clean), namespace.stream(dead), reader, width
        )
    ]


def archive_stream(
    spark: SparkSession,
    root: str,
    scope: str,
    source: str,
    table: str,
    group: str = "archive",
    keep_running: bool = False,
) -> StreamingQueries:
    """Merge a stream's examples into a table partitioned by day."""
    namespace = Scope(spark, root, scope)
    reader = namespace.group(
        group, keep_running, source=source, target=Folder(spark, table).uri
    )
    events = namespace.stream(source).follow()
    rejected = namespace.stream(f"{group}-rejected")
    return [
        archive.archive_examples(
            events, archive.example_archive(spark, table), rejected, reader
        )
    ]


def train(
    spark: SparkSession,
    registry: str,
    data: str,
    run_id: str,
    model: str = SHARED_MODEL,
    c_value: float = C_VALUE,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Fit a model on CSV files with a header and register it as a new version in the GENERATED stage."""
    return training.train_and_register(
        Registry(spark, registry), data, model, run_id, c_value, width
    )


def train_scopes(
    spark: SparkSession,
    registry: str,
    table: str,
    run_id: str,
    c_value: float = C_VALUE,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Fit and register one model per scope from a Parquet table of examples."""
    return training.train_scope_models(
        Registry(spark, registry), spark.read.parquet(table), run_id, c_value, width
    )


def train_warm(
    spark: SparkSession,
    registry: str,
    table: str,
    run_id: str,
    model: str = SHARED_MODEL,
    c_value: float = C_VALUE,
) -> DataFrame:
    """Warm-start from the deployed weights, fit on a Parquet table with checkpointing, and register the result."""
    run_id = make_model_run_id(run_id, model)

    def refit() -> DataFrame:
        base_model = _load_deployed_model(spark, registry, model)
        checkpoint = f"{registry}/progress/{run_id}"
        return training.refit_with_warm_start(
            base_model, spark.read.parquet(table), checkpoint, c_value
        ).drop("model_version")

    return Registry(spark, registry).register(run_id, refit)


def train_with_archive(
    spark: SparkSession,
    registry: str,
    table: str,
    archived: str,
    run_id: str,
    model: str = SHARED_MODEL,
    c_value: float = C_VALUE,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Fit and register a model on a Parquet table together with the table that archive-stream keeps."""
    examples = spark.read.parquet(table)
    events = archive.example_archive(spark, archived).read()
    return learning.retrain_with_archive(
        Registry(spark, registry), examples, events, model, run_id, c_value, width
    )


def train_weekly(
    spark: SparkSession,
    registry: str,
    table: str,
    validation_table: str,
    model: str = SHARED_MODEL,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Train and validate one version per week of examples in a Parquet table, skipping weeks that have one."""
    tables = spark.read.parquet(table), spark.read.parquet(validation_table)
    return retraining.retrain_weekly(
        Registry(spark, registry), *tables, model, width=width
    )


def validate(
    spark: SparkSession,
    registry: str,
    data: str,
    run_id: str,
    model: str = SHARED_MODEL,
    report: str | None = None,
    holdout: bool = False,
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Compare a model's candidate and deployed versions, and promote the candidate if it passes.

    Both are refitted using 5-fold cross-validation. With --holdout, their stored weights are evaluated instead.
    """
    model_registry = Registry(spark, registry, report_location=report)
    method = "holdout" if holdout else "refit"
    decision = validation.validate_and_promote(
        model_registry, data, model, run_id, method=method, margin=margin, width=width
    )
    return validation.outcome(model_registry, decision)


def validate_all(
    spark: SparkSession,
    registry: str,
    table: str,
    run_id: str,
    report: str | None = None,
    holdout: bool = False,
    margin: float = GATE_MARGIN,
    width: int = IMAGE_WIDTH,
) -> DataFrame:
    """Validate all models at once on a Parquet table of examples, and promote the candidates that pass."""
    model_registry = Registry(spark, registry, report_location=report)
    examples = spark.read.parquet(table)
    if not holdout:
        return bulk_validation.validate_by_refits(
            model_registry, examples, run_id, margin, width
        ).drop("coefficients")
    decisions = validation.validate_by_stored_weights(
        model_registry, examples, run_id, margin, width
    )
    model_registry.log_stages(
        f"{run_id}-first",
        history.plan_initial_promotions(model_registry.stage_log.read()),
    )
    return decisions


def show_report(
    spark: SparkSession, registry: str, model: str = SHARED_MODEL, last: int = 100
) -> None:
    """Print the last lines of a model's validation report. The full report is in the --report text files."""
    lines = Registry(spark, registry).reports.read()
    for line in reversed(
        lines.filter(lines.model_name == model).orderBy(lines.line_id.desc()).take(last)
    ):
        print(line.line_text)


def repair_registry(spark: SparkSession, registry: str, run_id: str) -> DataFrame:
    """Log saved versions missing from the stage log, complete interrupted promotions, and show each model's state."""
    model_registry = Registry(spark, registry)
    validation.repair(model_registry, run_id)
    return history.get_version_roles(model_registry.stage_log.read())


def copy_registry(spark: SparkSession, source: str, registry: str) -> str:
    """Initialize a registry from the tables in a data directory, or as a compacted copy of another registry."""
    Registry(spark, source).copy_to(registry)
    return registry


def predict(
    spark: SparkSession,
    registry: str,
    root: str,
    scope: str,
    source: str,
    target: str,
    model: str = SHARED_MODEL,
    per_scope: bool = False,
    fields: str = "prediction",
    group: str = "predict",
    keep_running: bool = False,
) -> StreamingQueries:
    """Score a stream with the deployed version and publish the predictions.

    --fields selects from prediction,label,model_name,model_version. With --per-scope, each event is scored by
    its scope's model if one exists.
    """
    namespace = Scope(spark, root, scope)
    model_registry = Registry(spark, registry)
    reader = namespace.group(
        group, keep_running, source=source, target=target, model=model
    )
    events = namespace.stream(source).follow()
    sink = serving.PredictionSink(namespace, target, tuple(fields.split(",")))
    if per_scope:
        return [serving.serve_per_scope(events, model_registry, sink, reader)]
    return [
        _require_found(
            serving.serve_deployed(events, model_registry, model, sink, reader), model
        )
    ]


def workflow(
    spark: SparkSession,
    registry: str,
    training_data: str,
    validation_data: str,
    run_id: str,
    root: str,
    scope: str,
    source: str,
    target: str,
    model: str = SHARED_MODEL,
    report: str | None = None,
    width: int = IMAGE_WIDTH,
    keep_running: bool = False,
    keep_retraining: bool = False,
    interval: str = RETRAIN_INTERVAL,
) -> StreamingQueries:
    """Train, validate and promote a model, then score a stream with it.

    With --keep-retraining, this repeats at every interval and scoring switches to each newly deployed version.
    """
    namespace = Scope(spark, root, scope)
    model_registry = Registry(spark, registry, report_location=report)
    events = namespace.stream(source).follow()
    sink = serving.PredictionSink(namespace, target)
    pipeline = Workflow(
        model_registry, model, training_data, validation_data, width=width
    )
    reader = namespace.group(
        "predict",
        keep_running or keep_retraining,
        source=source,
        target=target,
        model=model,
    )
    if not keep_retraining:
        return [_require_found(pipeline.run(run_id, events, sink, reader), model)]
    if not model_registry.deployed(model):
        pipeline.retrain(run_id)
    scoring_query = _require_found(
        serving.serve_latest(events, model_registry, model, sink, reader), model
    )
    retrain_reader = namespace.group(
        "retrain", True, target=Folder(spark, registry).uri, model=model
    )
    return [scoring_query, pipeline.keep_retraining(retrain_reader, interval)]


def backfill(
    spark: SparkSession,
    registry: str,
    root: str,
    scope: str,
    source: str,
    table: str,
    model: str = SHARED_MODEL,
    group: str = "backfill",
) -> StreamingQueries:
    """Score a stream's historical events with the deployed version and upsert them into a predictions table."""
    namespace = Scope(spark, root, scope)
    deployed = _load_deployed_model(spark, registry, model)
    reader = namespace.group(
        group,
        source=source,
        target=Folder(spark, table).uri,
        model=(model, deployed.version),
    )
    return [
        replay.backfill(
            namespace.stream(source).follow(),
            deployed,
            replay.predictions_table(spark, table),
            reader,
        )
    ]


def train_online(
    spark: SparkSession,
    registry: str,
    root: str,
    scope: str,
    source: str,
    table: str,
    model: str = SHARED_MODEL,
    group: str = "learn",
    keep_running: bool = False,
) -> StreamingQueries:
    """Update a copy of the deployed weights from a stream's labelled events, saving each update to a table."""
    namespace = Scope(spark, root, scope)
    base_model = _load_deployed_model(spark, registry, model)
    reader = namespace.group(
        group, keep_running, source=source, target=Folder(spark, table).uri, model=model
    )
    return [
        learning.train_online(
            namespace.stream(source).follow(),
            base_model,
            learning.updates_table(spark, table),
            reader,
        )
    ]


def register_online(
    spark: SparkSession,
    registry: str,
    table: str,
    run_id: str,
    model: str = SHARED_MODEL,
) -> DataFrame:
    """Register the latest train-online update as a GENERATED version, ready for validation."""
    return learning.register_last_update(
        Registry(spark, registry), learning.updates_table(spark, table), model, run_id
    )


def monitor(
    spark: SparkSession,
    name: str,
    root: str,
    scope: str,
    source: str,
    table: str,
    registry: str | None = None,
    training_table: str | None = None,
    model: str = SHARED_MODEL,
    keep_running: bool = False,
    show: bool = False,
) -> StreamingQueries | DataFrame:
    """Maintain a table of monitoring metrics for a stream, or only display that table with --show.

    Text streams support traffic and distinct-messages. Example streams support live-precision, hourly-accuracy and
    shadow-comparison (with --registry), pixel-drift (with --training-table) and prediction-drift (with both).
    A monitor is pinned to the model versions it started with, so use a new table to monitor a newer version.
    """
    namespace = Scope(spark, root, scope)
    stream = namespace.stream(source)
    monitored_models = []

    def load_deployed() -> LinearModel:
        monitored_models.append(_load_deployed_model(spark, registry, model))
        return monitored_models[-1]

    def load_candidate() -> LinearModel:
        model_registry = Registry(spark, registry)
        monitored_models.append(
            _require_found(
                model_registry.load(model, [model_registry.roles(model).candidate])[0],
                model,
                "generated",
            )
        )
        return monitored_models[-1]

    def read_training_examples() -> DataFrame:
        if training_table is None:
            raise SystemExit("This needs --training-table.")
        return spark.read.parquet(training_table)

    builders = {
        "traffic": lambda: monitors.traffic(stream.follow(TEXT_RECORD)),
        "distinct-messages": lambda: monitors.distinct_messages(
            stream.follow(TEXT_RECORD)
        ),
        "live-precision": lambda: monitors.live_precision(
            stream.follow(), load_deployed()
        ),
        "hourly-accuracy": lambda: monitors.hourly_accuracy(
            stream.follow(), load_deployed()
        ),
        "shadow-comparison": lambda: monitors.shadow_comparison(
            stream.follow(), load_deployed(), load_candidate()
        ),
        "pixel-drift": lambda: monitors.pixel_drift(
            stream.follow(), read_training_examples()
        ),
        "prediction-drift": lambda: monitors.prediction_drift(
            stream.follow(), load_deployed(), read_training_examples()
        ),
    }
    selected_monitor = _get_choice(builders, name)()
    if show:
        return selected_monitor.table(table).read()
    versions = [(m.name, m.version) for m in monitored_models]
    reader = namespace.group(
        name,
        keep_running,
        source=source,
        target=Folder(spark, table).uri,
        model=versions,
    )
    return [selected_monitor.start(table, reader)]


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame | str:
    """Run a predefined query on a data directory, and show the result or write it to a new Parquet directory."""
    modules = (
        features,
        scoring,
        evaluation,
        registry_queries,
        training_queries,
        stream_queries,
        monitor_queries,
    )
    queries_by_name = {
        function_name: function
        for module in modules
        for function_name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not function_name.startswith("_")
    }
    result = _get_choice(queries_by_name, name)(spark, data_dir)
    if output:
        result.write.parquet(output)
    return output or result


def _get_choice[T](choices: dict[str, T], name: str) -> T:
    if name not in choices:
        raise SystemExit(f"--name must be one of: {', '.join(sorted(choices))}")
    return choices[name]


def _load_deployed_model(
    spark: SparkSession, registry: str | None, model: str
) -> LinearModel:
    if registry is None:
        raise SystemExit("This needs --registry.")
    return _require_found(Registry(spark, registry).deployed(model), model)


def _require_found[T](value: T | None, model: str, stage: str = "deployed") -> T:
    if value is None:
        raise SystemExit(f"Model {model} has no {stage} version with weights.")
    return value


COMMANDS = (
    pack_wide,
    convert_archives,
    build_examples,
    ingest,
    relay,
    print_stream,
    restore_files,
    trace_lines,
    divert,
    archive_stream,
    train,
    train_scopes,
    train_warm,
    train_with_archive,
    train_weekly,
    validate,
    validate_all,
    show_report,
    repair_registry,
    copy_registry,
    predict,
    workflow,
    backfill,
    train_online,
    register_online,
    monitor,
    query,
)

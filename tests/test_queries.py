"""Compare every query that has a single exact result with its reference SQL."""

import pytest

from glyphline.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    monitors,
    monitors_sql,
    registry,
    registry_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests import odd_tables
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    features.select_label_features: features_sql.SELECT_LABEL_FEATURES,
    features.infer_wide_schema: features_sql.INFER_WIDE_SCHEMA,
    features.csv_load_report: features_sql.CSV_LOAD_REPORT,
    features.sink_csv: features_sql.SINK_CSV,
    features.parse_features: features_sql.PARSE_FEATURES,
    features.decode_csv_events: features_sql.DECODE_CSV_EVENTS,
    features.dataset_readiness: features_sql.DATASET_READINESS,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS,
    scoring.predict_label: scoring_sql.PREDICT_LABEL,
    scoring.predict_sql_function: scoring_sql.PREDICT_SQL_FUNCTION,
    scoring.predict_top_classes: scoring_sql.PREDICT_TOP_CLASSES,
    scoring.score_as_of_deployment: scoring_sql.SCORE_AS_OF_DEPLOYMENT,
    evaluation.macro_precision: evaluation_sql.MACRO_PRECISION,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.calibration_table: evaluation_sql.CALIBRATION_TABLE,
    evaluation.class_auc: evaluation_sql.CLASS_AUC,
    evaluation.confident_errors: evaluation_sql.CONFIDENT_ERRORS,
    evaluation.pixel_importance: evaluation_sql.PIXEL_IMPORTANCE,
    evaluation.training_objective: evaluation_sql.TRAINING_OBJECTIVE,
    evaluation.compare_models: evaluation_sql.COMPARE_MODELS,
    evaluation.version_leaderboard: evaluation_sql.VERSION_LEADERBOARD,
    evaluation.replay_promotions: evaluation_sql.REPLAY_PROMOTIONS,
    registry.latest_generated_version: registry_sql.LATEST_GENERATED_VERSION,
    registry.deployed_version: registry_sql.DEPLOYED_VERSION,
    registry.deployment_history: registry_sql.DEPLOYMENT_HISTORY,
    registry.audit_stage_log: registry_sql.AUDIT_STAGE_LOG,
    registry.model_sparsity: registry_sql.MODEL_SPARSITY,
    registry.parse_validation_reports: registry_sql.PARSE_VALIDATION_REPORTS,
    registry.promote_first_version: registry_sql.PROMOTE_FIRST_VERSION,
    registry.promote_replacement: registry_sql.PROMOTE_REPLACEMENT,
    registry.finish_interrupted_promotions: registry_sql.FINISH_INTERRUPTED_PROMOTIONS,
    streams.stream_sink: streams_sql.STREAM_SINK,
    streams.relay_without_repeats: streams_sql.RELAY_WITHOUT_REPEATS,
    streams.stream_predict: streams_sql.STREAM_PREDICT,
    streams.stream_predict_per_scope: streams_sql.STREAM_PREDICT_PER_SCOPE,
    streams.stream_dead_letters: streams_sql.STREAM_DEAD_LETTERS,
    streams.archive_stream_to_table: streams_sql.ARCHIVE_STREAM_TO_TABLE,
    streams.named_consumer: streams_sql.NAMED_CONSUMER,
    streams.consumer_lag: streams_sql.CONSUMER_LAG,
    monitors.stream_traffic: monitors_sql.STREAM_TRAFFIC,
    monitors.stream_registry_state: monitors_sql.STREAM_REGISTRY_STATE,
    monitors.stream_shadow_compare: monitors_sql.STREAM_SHADOW_COMPARE,
    monitors.stream_live_precision: monitors_sql.STREAM_LIVE_PRECISION,
    monitors.stream_hourly_accuracy: monitors_sql.STREAM_HOURLY_ACCURACY,
    monitors.stream_prediction_drift: monitors_sql.STREAM_PREDICTION_DRIFT,
    monitors.stream_pixel_drift: monitors_sql.STREAM_PIXEL_DRIFT,
}


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def lost_weights_dir(spark, tmp_path_factory) -> str:
    """Write tables in which the shared model has weights for older versions but not for the deployed one."""
    tables = odd_tables.build_tables()
    tables["model_weights"] = [
        row for row in tables["model_weights"] if row[:2] != ("main", 4)
    ]
    return odd_tables.write_tables(tmp_path_factory.mktemp("lost"), tables)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    assert assert_matches_sql(
        result_df, SQL_BY_QUERY[query], odd_dir
    ), "the odd rows should give a result"
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "query",
    [
        features.stratified_folds,
        evaluation.replay_promotions,
        registry.audit_stage_log,
        streams.stream_predict,
    ],
    ids=name_of,
)
def test_query_matches_sql_on_sample_data(spark, sample_dir, query):
    assert assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)


@pytest.mark.parametrize(
    "query",
    [
        scoring.predict_sql_function,
        evaluation.class_auc,
        evaluation.pixel_importance,
        streams.stream_predict,
        streams.stream_predict_per_scope,
        monitors.stream_live_precision,
        monitors.stream_shadow_compare,
    ],
    ids=name_of,
)
def test_no_fallback_to_older_version_when_weights_are_missing(
    spark, lost_weights_dir, query
):
    assert_matches_sql(
        query(spark, lost_weights_dir), SQL_BY_QUERY[query], lost_weights_dir
    )

"""DuckDB reference SQL for the scoring queries."""

from glyphline.queries.shared_sql import (
    REGISTRY_CTES,
    SCORABLE_EVENTS,
    prediction,
    shared_model_scoring_ctes,
    with_pixels,
)

PREDICT_LABEL = f"""{shared_model_scoring_ctes(with_pixels("validation_examples"))}
    SELECT row_id, validation_examples.label, prediction::float AS prediction
    FROM validation_examples LEFT JOIN scored USING (row_id) WHERE EXISTS (FROM shared)"""

PREDICT_SQL_FUNCTION = f"""{shared_model_scoring_ctes(with_pixels("train_examples"))}
    SELECT row_id, prediction::float AS prediction
    FROM train_examples LEFT JOIN scored USING (row_id) WHERE EXISTS (FROM shared)"""

PREDICT_TOP_CLASSES = f"""{shared_model_scoring_ctes(with_pixels("validation_examples"))}
    SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY score DESC, class_label)::int AS class_rank,
           class_label,
           exp(score - top) / sum(exp(score - top)) OVER (PARTITION BY row_id) AS probability
    FROM (SELECT row_id, list_max(scores) AS top, unnest(scores) AS score,
                 unnest(classes).class_label AS class_label
          FROM scored)
    QUALIFY class_rank <= 3"""

SCORE_AS_OF_DEPLOYMENT = f"""WITH {REGISTRY_CTES},
    served AS (
        SELECT event_id, scope_name AS model_name, pixels,
               (SELECT arg_max(model_version, (logged_at, log_id)) FROM stage_log
                WHERE stage = 'DEPLOYED' AND stage_log.model_name = scope_name AND logged_at <= stored_at)
                    AS model_version
        FROM (SELECT DISTINCT ON (event_id) * FROM ({SCORABLE_EVENTS})))
    SELECT event_id, model_version, {prediction()}::float AS prediction
    FROM served LEFT JOIN models USING (model_name, model_version)"""

WINNING_MARGINS = f"""{shared_model_scoring_ctes(SCORABLE_EVENTS)}
    SELECT prediction::float AS prediction, coalesce(list_max(scores) - list_reverse_sort(scores)[2], 0) AS value
    FROM scored"""

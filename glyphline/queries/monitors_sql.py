"""DuckDB reference SQL for the monitors' final result tables."""

from glyphline.queries.shared_sql import (
    SCORABLE_EVENTS,
    macro_precision,
    prediction,
    shared_model_scoring_ctes,
    select_valid_examples,
)

_SCORED = shared_model_scoring_ctes(SCORABLE_EVENTS)

STREAM_TRAFFIC = """
    SELECT scope_name, stored_at::date AS stored_day, sum(copies)::bigint AS n_rows, count(*) AS n_events,
           coalesce(sum(strlen(message)), 0)::bigint AS n_bytes,
           count(*) FILTER (stored_at > sent_at + INTERVAL 1 HOUR) AS n_late
    FROM (SELECT *, count(*) AS copies FROM text_events GROUP BY ALL) GROUP BY ALL"""

EXACT_DISTINCT_MESSAGES = """
    SELECT scope_name, count(message) AS n_rows, count(DISTINCT message) AS n_distinct FROM text_events GROUP BY ALL"""

STREAM_REGISTRY_STATE = """
    SELECT model_name, model_version, stage, log_id, logged_at, count(*) OVER version AS n_entries
    FROM stage_log WINDOW version AS (PARTITION BY model_name, model_version)
    QUALIFY log_id = max(log_id) OVER version"""

STREAM_SHADOW_COMPARE = f"""{_SCORED}
    SELECT deployed_prediction, candidate_prediction, count(*) AS n_rows, count(label) AS n_labelled,
           count(*) FILTER (label = deployed_prediction) AS n_deployed_right,
           count(*) FILTER (label = candidate_prediction) AS n_candidate_right
    FROM (SELECT label, prediction::float AS deployed_prediction,
                 {prediction("shared_candidate.classes")}::float AS candidate_prediction
          FROM scored, shared_candidate)
    GROUP BY ALL"""

STREAM_LIVE_PRECISION = f"""{_SCORED}, labelled AS (SELECT * FROM scored WHERE label IS NOT NULL)
    SELECT scope_name, n_rows AS n_labelled, score FROM ({macro_precision("labelled", "scope_name")})"""

STREAM_HOURLY_ACCURACY = f"""{_SCORED}
    SELECT date_trunc('hour', coalesce(sent_at, stored_at)) AS hour_start, count(*) AS n_rows,
           count(label) AS n_labelled,
           count(*) FILTER (label = prediction) AS n_correct, n_correct / nullif(n_labelled, 0) AS accuracy
    FROM scored GROUP BY hour_start"""

STREAM_PREDICTION_DRIFT = f"""{_SCORED},
    labels AS (SELECT unnest(classes).class_label AS class_label FROM shared),
    trained AS (
        SELECT class_label, (count(label) + 1) / sum(count(label) + 1) OVER () AS q
        FROM labels LEFT JOIN ({select_valid_examples("train_examples")}) ON label = class_label GROUP BY class_label),
    daily AS (
        SELECT stored_at::date AS stored_day, class_label, count(*) AS n_rows,
               count(*) FILTER (prediction = class_label) + 1 AS n
        FROM scored, labels GROUP BY ALL)
    SELECT stored_day, n_rows, sum((p - q) * ln(p / q)) AS psi
    FROM (SELECT *, n / sum(n) OVER (PARTITION BY stored_day) AS p FROM daily) JOIN trained USING (class_label)
    GROUP BY ALL"""

STREAM_PIXEL_DRIFT = f"""
    WITH streamed AS (
        SELECT week_start, pixel_index, count(*) AS n_rows, avg(pixel) AS stream_mean
        FROM (SELECT date_trunc('week', stored_at)::date AS week_start, unnest(pixels) AS pixel,
                     unnest(range(196))::int AS pixel_index FROM ({SCORABLE_EVENTS}))
        GROUP BY ALL),
    trained AS (
        SELECT pixel_index, avg(pixel) AS train_mean, stddev_pop(pixel) AS train_std
        FROM (SELECT unnest(pixels) AS pixel, unnest(range(196))::int AS pixel_index FROM ({select_valid_examples("train_examples")}))
        GROUP BY ALL)
    SELECT *, (abs(stream_mean - train_mean) > 0.1::double * train_std) IS TRUE AS drifted
    FROM streamed LEFT JOIN trained USING (pixel_index)"""

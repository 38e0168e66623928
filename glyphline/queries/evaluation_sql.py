"""DuckDB reference SQL for the evaluation queries."""

from glyphline.queries.shared_sql import (
    REGISTRY_CTES,
    VERSION_SCORES,
    class_scores,
    macro_precision,
    prediction,
    shared_model_scoring_ctes,
    select_valid_examples,
)

_SCORED = shared_model_scoring_ctes(select_valid_examples("validation_examples"))

MACRO_PRECISION = f"{_SCORED} {macro_precision('scored', 'scope_name')}"

CONFUSION_MATRIX = f"""{_SCORED}
    SELECT label, prediction AS predicted_label, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
    FROM scored GROUP BY label, prediction"""

CLASS_REPORT = f"""{_SCORED}
    SELECT class_label, count(*) FILTER (label = class_label) AS n_true,
           count(*) FILTER (prediction = class_label) AS n_predicted, count(*) FILTER (label = prediction) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
           coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall, 2 * n_correct / (n_true + n_predicted) AS f1
    FROM (SELECT label, prediction, unnest(list_distinct([label, prediction])) AS class_label FROM scored)
    GROUP BY class_label"""

CALIBRATION_TABLE = f"""{_SCORED}
    SELECT least(floor(10 * confidence + 1e-9), 9)::int AS confidence_bin, count(*) AS n_rows,
           avg(confidence) AS mean_confidence, avg((label = prediction)::int) AS accuracy
    FROM (SELECT *, 1 / list_sum([exp(score - list_max(scores)) FOR score IN scores]) AS confidence FROM scored)
    GROUP BY ALL"""

CLASS_AUC = f"""{_SCORED},
    margins AS (
        SELECT classes[place].class_label AS class_label, label = class_label AS positive,
               coalesce(scores[place] - list_max(scores[:place - 1] || scores[place + 1:]), 0) AS margin
        FROM (SELECT *, generate_subscripts(scores, 1) AS place FROM scored)),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY class_label ORDER BY margin)
                  + (count(*) OVER (PARTITION BY class_label, margin) - 1) / 2 AS mid_rank
        FROM margins)
    SELECT class_label, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
           (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
               AS auc
    FROM (SELECT unnest(classes).class_label AS class_label FROM shared) LEFT JOIN ranked USING (class_label)
    GROUP BY class_label"""

CONFIDENT_ERRORS = f"""{_SCORED}
    SELECT label, row_number() OVER (PARTITION BY label ORDER BY score_gap DESC, row_id)::int AS place, row_id,
           prediction AS predicted_label, score_gap
    FROM (SELECT *, [class.class_label FOR class IN classes] AS labels,
                 list_max(scores) - scores[list_position(labels, label)] AS score_gap
          FROM scored)
    WHERE label != prediction AND score_gap IS NOT NULL
    QUALIFY place <= 20"""

PIXEL_IMPORTANCE = f"""{_SCORED},
    blanked AS (
        SELECT position, label, prediction, {prediction(image="image")} AS after
        FROM (SELECT *, pixels[:position] || [0::double] || pixels[position + 2:] AS image
              FROM scored, range(196) positions(position) WHERE pixels[position + 1] != 0))
    SELECT position::int AS pixel_index, count(*) FILTER (prediction != after) AS n_changed,
           count(*) FILTER (prediction = label AND after != label) AS n_broken,
           count(*) FILTER (prediction != label AND after = label) AS n_mended
    FROM (SELECT position FROM range(196) positions(position), shared) LEFT JOIN blanked USING (position)
    GROUP BY position"""

TRAINING_OBJECTIVE = f"""WITH {REGISTRY_CTES},
    versions AS (SELECT * FROM models JOIN model_versions USING (model_name, model_version) WHERE model_name = 'main'),
    scored AS (
        SELECT model_version, label, pixels, [class.class_label FOR class IN classes] AS labels,
               {class_scores()} AS scores
        FROM ({select_valid_examples("train_examples")}), versions WHERE list_contains(labels, label)),
    shares AS MATERIALIZED (
        SELECT model_version, label, pixels, unnest(labels) AS class_label,
               unnest(scores) - list_max(scores) - ln(list_sum([exp(score - list_max(scores)) FOR score IN scores]))
                   AS log_share
        FROM scored),
    losses AS (
        SELECT model_version, count(*) AS n, -sum(log_share) AS loss
        FROM shares WHERE label = class_label GROUP BY ALL),
    slopes AS (
        SELECT model_version, class_label, position, sum(residual * pixel) AS slope
        FROM (SELECT model_version, class_label, exp(log_share) - (label = class_label)::int AS residual,
                     unnest(pixels) AS pixel, unnest(range(196)) AS position FROM shares)
        GROUP BY ALL),
    cells AS (
        SELECT model_version, class_label, unnest(weights) AS weight, unnest(range(196)) AS position
        FROM model_weights WHERE model_name = 'main')
    SELECT model_version, coalesce(any_value(n), 0) AS n_rows, coalesce(any_value(loss), 0) AS log_loss,
           any_value(c_value) * log_loss + sum(abs(weight)) AS objective,
           max(CASE WHEN weight != 0 THEN abs(c_value * coalesce(slope, 0) + sign(weight))
                    ELSE greatest(abs(c_value * coalesce(slope, 0)) - 1, 0) END) AS max_violation
    FROM cells JOIN (SELECT model_version, c_value FROM versions) USING (model_version)
    LEFT JOIN slopes USING (model_version, class_label, position) LEFT JOIN losses USING (model_version)
    GROUP BY model_version"""

COMPARE_MODELS = f"{VERSION_SCORES} SELECT * FROM comparisons"

VERSION_LEADERBOARD = f"""{VERSION_SCORES}
    SELECT model_name, model_version, stage AS last_stage, n_rows, score,
           row_number() OVER (PARTITION BY model_name ORDER BY round(score, 9) DESC, model_version DESC)::int AS place
    FROM scores LEFT JOIN last_stages USING (model_name, model_version)"""

REPLAY_PROMOTIONS = f"""WITH RECURSIVE
    queue AS MATERIALIZED (
        {VERSION_SCORES}
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY model_version) AS turn FROM scores),
    replay AS (
        SELECT model_name, unnest([0.5, 0.05, 0]::double[]) AS gate_margin, turn, 1 AS n_deployed,
               model_version AS final_version, score AS final_score
        FROM queue WHERE turn = 1
        UNION ALL
        SELECT model_name, gate_margin, turn, n_deployed + passed::int,
               CASE WHEN passed THEN model_version ELSE final_version END,
               CASE WHEN passed THEN score ELSE final_score END
        FROM (SELECT queue.*, replay.* EXCLUDE (model_name, turn), score >= final_score - gate_margin - 1e-9 AS passed
              FROM replay JOIN queue ON queue.model_name = replay.model_name AND queue.turn = replay.turn + 1))
    SELECT model_name, gate_margin, n_deployed, (turn - n_deployed)::int AS n_rejected, final_version, final_score
    FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY model_name)"""

LABEL_SCORES = f"""{_SCORED}
    SELECT scores, list_position([class.class_label FOR class IN classes], label) - 1 AS label_index
    FROM scored WHERE label_index IS NOT NULL"""

PAIRED_PREDICTIONS = f"""{_SCORED}
    SELECT label, prediction AS by_deployed, {prediction("shared_candidate.classes")} AS by_candidate
    FROM scored, shared_candidate"""

"""DuckDB reference SQL for the registry queries."""

from glyphline.queries.shared_sql import REGISTRY_CTES, VERSION_SCORES, is_number

LATEST_GENERATED_VERSION = f"""WITH {REGISTRY_CTES}
    SELECT model_name, max(model_version) FILTER (stage = 'GENERATED') AS model_version,
           count(*) FILTER (stage = 'GENERATED') AS n_generated
    FROM last_stages GROUP BY model_name"""

DEPLOYED_VERSION = f"WITH {REGISTRY_CTES} SELECT * FROM model_weights SEMI JOIN deployed USING (model_name, model_version)"

_STAGE_TRANSITIONS = """
    SELECT *, lag(stage) OVER (PARTITION BY model_name, model_version ORDER BY log_id) AS previous_stage
    FROM stage_log"""

DEPLOYMENT_HISTORY = f"""
    SELECT log_id, model_name, model_version, logged_at AS deployed_at,
           lead(logged_at) OVER later AS ended_at, lead(stage) OVER later AS end_stage
    FROM ({_STAGE_TRANSITIONS}) WHERE stage IS DISTINCT FROM previous_stage
    WINDOW later AS (PARTITION BY model_name, model_version ORDER BY log_id)
    QUALIFY stage = 'DEPLOYED'"""

AUDIT_STAGE_LOG = f"""
    WITH spans AS (
        SELECT *, lead(log_id) OVER (PARTITION BY model_name, model_version ORDER BY log_id) AS until_id FROM stage_log)
    SELECT * FROM (
        SELECT log_id, model_name, model_version, previous_stage, stage,
               CASE WHEN stage = previous_stage THEN 'repeat'
                    WHEN stage IS DISTINCT FROM CASE WHEN previous_stage IS NULL THEN 'GENERATED'
                                                     WHEN previous_stage = 'GENERATED' THEN 'VALIDATED'
                                                     WHEN previous_stage = 'VALIDATED' THEN 'DEPLOYED'
                                                     WHEN previous_stage = 'DEPLOYED' THEN 'DEPRECATED' END
                        THEN 'bad_move'
                    WHEN stage = 'DEPLOYED' AND EXISTS (
                        SELECT 1 FROM spans
                        WHERE spans.model_name = moves.model_name AND spans.stage = 'DEPLOYED'
                          AND spans.log_id < moves.log_id
                          AND (until_id IS NULL OR until_id > moves.log_id)) THEN 'double_deploy' END AS finding
        FROM ({_STAGE_TRANSITIONS}) moves)
    WHERE finding IS NOT NULL"""

MODEL_SPARSITY = """
    WITH cells AS MATERIALIZED (
        SELECT model_name, model_version, class_label, unnest(weights) AS weight, unnest(range(196)) AS pixel
        FROM model_weights),
    versions AS MATERIALIZED (
        SELECT model_name, model_version, count(DISTINCT class_label)::int AS n_classes,
               count(*) FILTER (weight != 0) AS n_nonzero,
               (count(DISTINCT pixel) FILTER (weight != 0))::int AS n_pixels_used,
               lag(model_version) OVER (PARTITION BY model_name ORDER BY model_version) AS previous_version
        FROM cells GROUP BY model_name, model_version),
    signed AS (
        SELECT * FROM cells
        UNION ALL
        SELECT cells.model_name, versions.model_version, class_label, -weight, pixel
        FROM cells JOIN versions ON versions.model_name = cells.model_name AND previous_version = cells.model_version),
    changes AS (
        SELECT model_name, model_version, sum(abs(difference)) AS change
        FROM (SELECT model_name, model_version, class_label, pixel, sum(weight) AS difference FROM signed GROUP BY ALL)
        GROUP BY ALL)
    SELECT versions.*, CASE WHEN previous_version IS NOT NULL THEN change END AS weight_change
    FROM versions JOIN changes USING (model_name, model_version)"""

PARSE_VALIDATION_REPORTS = f"""
    WITH parts AS (
        SELECT line_id, model_name, regexp_extract(
            line_text, '^(deployed|generated) model version: ([0-9]{{1,18}}) scores: (.*)$',
            ['role', 'version', 'score']) AS part
        FROM report_lines),
    lines AS (SELECT *, CASE WHEN part.score = 'nan' OR {is_number("part.score")} THEN part END AS this FROM parts),
    pairs AS (SELECT *, lead(this) OVER (PARTITION BY model_name ORDER BY line_id) AS following FROM lines)
    SELECT line_id, model_name, this.version::bigint AS deployed_version,
           nullif(this.score, 'nan')::double AS deployed_score,
           following.version::bigint AS candidate_version, nullif(following.score, 'nan')::double AS candidate_score,
           (candidate_score >= deployed_score - 0.5 - 1e-9) IS TRUE AS accepted
    FROM pairs WHERE this.role = 'deployed' AND following.role = 'generated'"""

UNLOGGED_VERSIONS = """
    SELECT model_name, model_version, 'GENERATED' AS stage, model_path
    FROM model_versions SEMI JOIN model_weights USING (model_name, model_version)
    ANTI JOIN stage_log USING (model_name, model_version)"""

PROMOTE_FIRST_VERSION = f"""WITH {REGISTRY_CTES}
    SELECT model_name, unnest([1, 2]) AS step, candidate_version AS model_version,
           unnest(['VALIDATED', 'DEPLOYED']) AS stage
    FROM roles WHERE deployed_version IS NULL AND candidate_version IS NOT NULL"""

PROMOTE_REPLACEMENT = f"""{VERSION_SCORES},
    changes AS (
        SELECT model_name, 0 AS phase, model_version, 'DEPRECATED' AS stage
        FROM last_stages JOIN comparisons USING (model_name) WHERE accepted AND last_stages.stage = 'DEPLOYED'
        UNION ALL
        SELECT model_name, unnest([1, 2]), candidate_version, unnest(['VALIDATED', 'DEPLOYED'])
        FROM comparisons WHERE accepted)
    SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY phase, model_version DESC))::int AS step,
           model_version, stage
    FROM changes"""

REPORTED_SCORES = f"""{VERSION_SCORES}
    SELECT model_name, unnest([1, 2]) AS line_no, unnest(['deployed', 'generated']) AS role,
           unnest([deployed_version, candidate_version]) AS model_version,
           unnest([deployed_score, candidate_score]) AS score
    FROM comparisons"""

FINISH_INTERRUPTED_PROMOTIONS = f"""WITH {REGISTRY_CTES},
    live AS (
        SELECT *, max(model_version) OVER (PARTITION BY model_name) AS target
        FROM last_stages WHERE stage IN ('VALIDATED', 'DEPLOYED'))
    SELECT model_name, model_version, 'DEPLOYED' AS stage FROM live
    WHERE model_version = target AND live.stage = 'VALIDATED'
    UNION ALL
    SELECT model_name, model_version, 'DEPRECATED' FROM live WHERE model_version != target AND stage = 'DEPLOYED'"""

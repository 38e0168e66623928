"""DuckDB reference SQL for the feature queries."""

from glyphline.queries.shared_sql import (
    all_numbers,
    example_records,
    fields,
    is_number,
    pixels,
    select_valid_examples,
)

ACCEPTED_WIDE_LINES = f"""
    SELECT file_path, [CASE WHEN cell NOT IN ('', 'NaN', 'nan', 'NA', 'NULL') THEN cell END FOR cell IN fields] AS texts
    FROM (SELECT file_path, {fields("line_text")} AS fields FROM wide_lines WHERE line_text != '')
    WHERE len(fields) <= 197
      AND list_bool_and([cell IN ('', 'NaN', 'nan', 'NA', 'NULL') OR {is_number("cell")} FOR cell IN fields])"""

SELECT_LABEL_FEATURES = "SELECT label, img FROM train_examples"

INFER_WIDE_SCHEMA = f"""
    SELECT position::int AS column_index, count(cell) AS n_present, count(texts) - count(cell) AS n_missing,
           min(cell::double) AS min_value, max(cell::double) AS max_value,
           CASE WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) = count(texts)
                THEN 'long' ELSE 'double' END AS column_type
    FROM (SELECT *, texts[position + 1] AS cell
          FROM range(197) columns(position) LEFT JOIN ({ACCEPTED_WIDE_LINES}) ON true)
    GROUP BY position"""

CSV_LOAD_REPORT = f"""
    SELECT file_path, verdict, count(*) AS n_lines, min(line_id) AS first_line_id
    FROM ({example_records("packed_lines", "line_text")}) GROUP BY ALL"""

SINK_CSV = """
    SELECT label::float AS label, coalesce([value FOR value IN embedding IF NOT isnan(value)], []) AS features
    FROM embeddings"""

PARSE_FEATURES = f"""
    SELECT row_id,
           CASE WHEN coalesce(img, '') = '' THEN 'missing' WHEN NOT {all_numbers("img")} THEN 'bad_token'
                WHEN len(string_split(img, ' ')) != 196 THEN 'wrong_width' ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'missing' THEN 0 ELSE len(string_split(img, ' ')) END::int AS n_tokens,
           CASE WHEN verdict IN ('ok', 'wrong_width') THEN try_cast(string_split(img, ' ') AS double[]) END AS pixels
    FROM train_examples"""

DECODE_CSV_EVENTS = f"SELECT event_id, verdict, label, img FROM ({example_records('example_events', 'payload')})"

DATASET_READINESS = f"""
    WITH examples AS (
        SELECT dataset_name, scope_name, label, {pixels("img")} IS NOT NULL AS valid
        FROM (SELECT 'train' AS dataset_name, * FROM train_examples
              UNION ALL SELECT 'validation', * FROM validation_examples)),
    classes AS (
        SELECT dataset_name, scope_name, count(*) AS n_classes, min(n) AS smallest_class, sum(n) AS n_usable
        FROM (SELECT dataset_name, scope_name, label, count(*) AS n FROM examples
              WHERE valid AND label IS NOT NULL GROUP BY ALL)
        GROUP BY ALL),
    totals AS (
        SELECT dataset_name, scope_name, count(*) AS n_rows, count(*) - count(label) AS n_unlabelled,
               count(*) FILTER (NOT valid) AS n_bad_img
        FROM examples GROUP BY ALL)
    SELECT totals.*, coalesce(n_usable, 0)::bigint AS n_usable, coalesce(n_classes, 0)::int AS n_classes,
           coalesce(smallest_class, 0) AS smallest_class, (n_classes >= 2 AND smallest_class >= 5) IS TRUE AS ready
    FROM totals LEFT JOIN classes USING (dataset_name, scope_name)"""

STRATIFIED_FOLDS = f"""
    WITH ranked AS MATERIALIZED (
        SELECT row_id, label, row_number() OVER (PARTITION BY label ORDER BY row_id) AS place,
               min(row_id) OVER (PARTITION BY label) AS first_id
        FROM ({select_valid_examples("validation_examples")})),
    dealt AS (SELECT label, (row_number() OVER (ORDER BY first_id, place) - 1) % 5 AS fold FROM ranked),
    runs AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
    SELECT row_id, label, fold::int AS fold FROM ranked JOIN runs USING (label, place)"""

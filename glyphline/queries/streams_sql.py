"""DuckDB reference SQL for the stream queries."""

from glyphline.queries.shared_sql import (
    REGISTRY_CTES,
    SCORABLE_EVENTS,
    all_numbers,
    example_records,
    prediction,
    shared_model_scoring_ctes,
)

_RECORDS = example_records("example_events", "payload")
_POSITIONS = "SELECT DISTINCT ON (scope_name, group_name) * FROM reader_commits ORDER BY commit_id DESC"

STREAM_SINK = "SELECT * FROM text_events"

RELAY_WITHOUT_REPEATS = "SELECT DISTINCT event_id, scope_name, message FROM text_events"

STREAM_PREDICT = f"{shared_model_scoring_ctes(SCORABLE_EVENTS)} SELECT event_id, prediction::float AS prediction FROM scored"

STREAM_PREDICT_PER_SCOPE = f"""WITH {REGISTRY_CTES},
    routed AS (
        SELECT *, CASE WHEN scope_name IN (SELECT model_name FROM deployed) THEN scope_name ELSE 'main' END AS wanted
        FROM ({SCORABLE_EVENTS}))
    SELECT event_id, model_name, model_version, {prediction()}::float AS prediction
    FROM routed LEFT JOIN deployed ON model_name = wanted"""

STREAM_DEAD_LETTERS = f"""
    SELECT event_id,
           CASE WHEN verdict != 'ok' THEN verdict WHEN img IS NULL THEN 'missing_img'
                WHEN NOT {all_numbers("img")} THEN 'bad_token'
                WHEN len(string_split(img, ' ')) != 196 THEN 'wrong_width' END AS reason,
           payload
    FROM ({_RECORDS}) WHERE reason IS NOT NULL"""

ARCHIVE_STREAM_TO_TABLE = f"""
    SELECT DISTINCT event_id, stored_at::date AS stored_day, scope_name, label, img FROM ({_RECORDS})
    WHERE verdict = 'ok'"""

NAMED_CONSUMER = f"""
    SELECT group_name, scope_name, last_event_id AS start_position, count(*) FILTER (due) AS n_delivered,
           coalesce(max(event_id) FILTER (due), last_event_id) AS end_position
    FROM (SELECT *, last_event_id IS NULL OR event_id > last_event_id AS due
          FROM (SELECT *, unnest(['group1', 'group2']) AS group_name FROM text_events)
          LEFT JOIN ({_POSITIONS}) USING (scope_name, group_name))
    GROUP BY group_name, scope_name, last_event_id"""

CONSUMER_LAG = f"""
    SELECT positions.scope_name, group_name, last_event_id, count(DISTINCT event_id) AS n_pending,
           min(stored_at) AS oldest_pending_at
    FROM ({_POSITIONS}) positions
    LEFT JOIN text_events ON text_events.scope_name = positions.scope_name
        AND (last_event_id IS NULL OR event_id > last_event_id)
    GROUP BY ALL"""

DELIVERY_DELAYS = """
    SELECT scope_name, (epoch_us(stored_at) - epoch_us(sent_at)) / 1e6 AS value FROM example_events
    WHERE sent_at IS NOT NULL"""

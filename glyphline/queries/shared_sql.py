"""Shared DuckDB SQL fragments for parsing numbers and records, validating rows, and computing predictions and scores."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^,"\r\n]*)'


def is_number(text: str) -> str:
    in_float_range = f"abs(try_cast({text} AS double)) < 3.4028235677973366e38"
    return (
        f"(regexp_full_match({text}, '{NUMBER_PATTERN}') AND {in_float_range}) IS TRUE"
    )


def all_numbers(img: str) -> str:
    return (
        f"list_bool_and([{is_number('token')} FOR token IN string_split({img}, ' ')])"
    )


def pixels(img: str) -> str:
    """Build an expression that parses ``img`` into a pixel array, or null if it is invalid."""
    tokens = f"string_split({img}, ' ')"
    return f"CASE WHEN len({tokens}) = 196 AND {all_numbers(img)} THEN try_cast({tokens} AS double[]) END"


def fields(line: str) -> str:
    """Build an expression that splits a CSV record into unquoted fields, or null if its quoting is malformed."""
    unquoted = """CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END"""
    return f"""CASE WHEN regexp_full_match({line}, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*')
                    THEN [{unquoted} FOR field IN regexp_extract_all({line} || ',', '{CSV_FIELD_PATTERN},', 1)] END"""


def example_records(table: str, line: str) -> str:
    """Build a query that parses and validates each CSV line, adding ``verdict``, ``label`` and ``img`` columns."""
    return f"""
        SELECT * EXCLUDE (fields),
               CASE WHEN coalesce({line}, '') = '' THEN 'empty'
                    WHEN fields IS NULL THEN 'bad_quoting'
                    WHEN len(fields) != 2 THEN 'field_count'
                    WHEN fields[1] != '' AND NOT {is_number("fields[1]")} THEN 'bad_label'
                    ELSE 'ok' END AS verdict,
               CASE WHEN verdict = 'ok' THEN try_cast(fields[1] AS float) END AS label,
               CASE WHEN verdict = 'ok' THEN nullif(fields[2], '') END AS img
        FROM (SELECT *, {fields(line)} AS fields FROM {table})"""


def with_pixels(table: str) -> str:
    """Build a query that adds a ``pixels`` column and keeps only rows with a valid ``img``."""
    return f"SELECT * FROM (SELECT *, {pixels('img')} AS pixels FROM {table}) WHERE pixels IS NOT NULL"


def select_valid_examples(table: str) -> str:
    return f"{with_pixels(table)} AND label IS NOT NULL"


def class_scores(classes: str = "classes", image: str = "pixels") -> str:
    # The pixels are copied because list_dot_product rejects nulls even in rows that a filter has dropped.
    return f"[class.intercept + list_dot_product(class.weights, [pixel FOR pixel IN {image}]) FOR class IN {classes}]"


def prediction(classes: str = "classes", image: str = "pixels") -> str:
    scores = class_scores(classes, image)
    return f"{classes}[list_position({scores}, list_max({scores}))].class_label"


def macro_precision(scored_table: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, sum(n_true)::bigint AS n_rows, count(*)::int AS n_classes,
               avg(CASE WHEN n_predicted = 0 THEN 0 ELSE n_correct / n_predicted END) AS score
        FROM (SELECT {group_keys}, count(*) FILTER (label = class) AS n_true,
                     count(*) FILTER (prediction = class) AS n_predicted,
                     count(*) FILTER (label = prediction) AS n_correct
              FROM (SELECT {group_keys}, label, prediction, unnest(list_distinct([label, prediction])) AS class FROM {scored_table})
              GROUP BY {group_keys}, class)
        GROUP BY {group_keys}"""


SCORABLE_EVENTS = with_pixels(f"({example_records('example_events', 'payload')})")

REGISTRY_CTES = """
    last_stages AS (SELECT model_name, model_version, arg_max(stage, log_id) AS stage FROM stage_log GROUP BY ALL),
    roles AS (
        SELECT model_name, max(model_version) FILTER (stage = 'DEPLOYED') AS deployed_version,
               max(model_version) FILTER (stage = 'GENERATED') AS candidate_version
        FROM last_stages GROUP BY ALL),
    models AS (
        SELECT model_name, model_version,
               list({'class_label': class_label, 'intercept': intercept, 'weights': weights} ORDER BY class_label)
                   AS classes
        FROM model_weights GROUP BY ALL),
    deployed AS (SELECT models.* FROM models JOIN roles USING (model_name) WHERE model_version = deployed_version),
    shared AS (SELECT * FROM deployed WHERE model_name = 'main'),
    shared_candidate AS (
        SELECT models.* FROM models JOIN roles USING (model_name)
        WHERE model_name = 'main' AND model_version = candidate_version)"""


def shared_model_scoring_ctes(source_query: str) -> str:
    """Build a WITH clause whose final CTE, ``scored``, adds the deployed shared model's scores and prediction."""
    return f"""WITH {REGISTRY_CTES},
        scored AS MATERIALIZED (
            SELECT *, {class_scores()} AS scores, {prediction()} AS prediction FROM ({source_query}), shared)"""


VERSION_SCORES = f"""WITH {REGISTRY_CTES},
    examples AS MATERIALIZED ({select_valid_examples("validation_examples")}),
    scored AS MATERIALIZED (
        SELECT model_name, model_version, label, {prediction()} AS prediction
        FROM (SELECT *, unnest(list_distinct([scope_name, 'main'])) AS model_name FROM examples)
        JOIN models USING (model_name)),
    scores AS MATERIALIZED ({macro_precision("scored", "model_name, model_version")}),
    comparisons AS (
        SELECT roles.*, earlier.n_rows, earlier.score AS deployed_score, later.score AS candidate_score,
               later.score >= earlier.score - 0.5 - 1e-9 AS accepted
        FROM roles
        JOIN scores earlier ON earlier.model_name = roles.model_name AND earlier.model_version = deployed_version
        JOIN scores later ON later.model_name = roles.model_name AND later.model_version = candidate_version)"""

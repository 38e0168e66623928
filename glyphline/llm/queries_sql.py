"""DuckDB reference queries for the corpus reports expressible in SQL. They use brute force and suit only small tables."""

import string

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{_WORD_PATTERN}') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([array_to_string(words[start + 1 : start + 4], ' ')
                                      FOR start IN range(least(greatest(len(words) - 3, 1), len(words)))]) AS shingles
        FROM split),
    members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS neighbour FROM members one JOIN members other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
    reachable(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT neighbour, origin FROM reachable JOIN links USING (doc_id))
    SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets)
    JOIN (SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

WORDS_OUTSIDE_REPEATS = f"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    windows AS (
        SELECT *, CASE WHEN place + 35 <= size THEN md5(string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) END AS passage
        FROM placed),
    counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

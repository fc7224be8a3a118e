"""Brute-force DuckDB SQL reference implementations of ``queries``, used as test oracles."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN v])
      AND list_bool_or([x != 0 FOR x IN v])),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v) AND x.id != y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.98 END),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
nodes AS (
    SELECT id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM worded),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM postings x JOIN postings y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id FROM nodes JOIN components USING (id)
"""

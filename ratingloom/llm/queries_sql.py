"""DuckDB SQL reference implementations of the exact queries in :mod:`ratingloom.llm.queries`."""

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS place
          FROM (SELECT doc_id, {_WORDS} AS words FROM documents))),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlaps_of AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle IS NOT DISTINCT FROM b.shingle GROUP BY ALL),
links AS (
    SELECT o.doc_id, partner
    FROM overlaps_of o JOIN sizes a ON a.doc_id = o.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 5 * shared >= 4 * (a.size + b.size - shared)),
reached AS (
    SELECT doc_id, partner FROM links
    UNION SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.partner)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id) classes
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) counts USING (doc_id)"""

EXACT_NEIGHBORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
common AS (
    SELECT line_key, true AS is_common FROM keyed
    WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_common IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id"""

"""Brute-force DuckDB reference queries for the reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Connected components of `nodes (id)`. The edge list `links (a, b)` must contain both directions.
_CLASSES = """
reach (id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON other = a),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reach GROUP BY id
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0
),
links AS (
    SELECT p.id AS a, q.id AS b FROM usable p JOIN usable q ON len(p.v) = len(q.v)
    WHERE p.id <> q.id AND list_cosine_similarity(p.v, q.v) >= 0.95
), {_CLASSES}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

SHINGLE_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS.format(text=_LOWER_CASED)} AS words FROM documents),
words AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT id,
        string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
),
nodes AS (SELECT id, count(shingle) AS size FROM (SELECT id FROM texts) LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT p.id AS a, q.id AS b, count(*) AS n FROM shingles p JOIN shingles q USING (shingle)
    WHERE p.id <> q.id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN nodes p ON a = p.id JOIN nodes q ON b = q.id
    WHERE 100 * n >= 75 * (p.size + q.size - n)
), {_CLASSES}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM nodes JOIN classes USING (id)
"""

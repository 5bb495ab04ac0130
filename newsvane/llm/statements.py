"""DuckDB reference queries for some of the corpus jobs, run against views of the input tables.

The queries use brute-force comparisons, so they are only suitable for small tables with unique ids.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
# Transitive closure of links(a, b), which must include a self-loop for every node.
_TRANSITIVE_CLOSURE_CTE = """
reached(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[s:s + 9] FOR s IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM (SELECT item_id, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM benchmark)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[s:s + width - 1] FOR s IN range(1, len(words) + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([md5(array_to_string(words[s:s + 49], ' ')) FOR s IN range(1, len(words) - 48)])
               AS phrase
    FROM (SELECT doc_id, regexp_extract_all(text, {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents)
), starts AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM words
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT vec_id AS a, vec_id AS b FROM embeddings
    UNION
    SELECT one.vec_id, other.vec_id FROM usable one, usable other
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), {_TRANSITIVE_CLOSURE_CTE}
SELECT a AS vec_id, n_links, min(b) AS component_id, a = min(b) AS kept
FROM reached JOIN (SELECT a, count(*) - 1 AS n_links FROM links GROUP BY a) USING (a)
GROUP BY a, n_links
"""

DOCUMENT_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[s:s + 4] FOR s IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WHITESPACE_TOKEN_PATTERN}) AS words FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT doc_id AS a, doc_id AS b FROM documents
    UNION
    SELECT one.doc_id, other.doc_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), {_TRANSITIVE_CLOSURE_CTE}
SELECT a AS doc_id, coalesce(any_value(size), 0) AS n_shingles, min(b) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id AS a, size FROM sized) USING (a)
GROUP BY a
"""

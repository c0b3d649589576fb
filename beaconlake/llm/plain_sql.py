"""Brute-force reference implementations of the queries in DuckDB SQL, independent of Spark."""

NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM (SELECT DISTINCT vec_id, embedding FROM embeddings)
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Exact result, equal to what the index returns at 100% recall.
EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM usable a JOIN usable b ON a.node <> b.node
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT node, vec_id FROM numbered
    UNION
    SELECT links.other, reached.vec_id FROM reached JOIN links USING (node)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id,
    coalesce(vec_id = component_id, false) AS kept
FROM numbered
JOIN (SELECT node, min(vec_id) AS component_id FROM reached GROUP BY node) USING (node)
LEFT JOIN (SELECT node, count(*) AS n_links FROM links GROUP BY node) USING (node)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT doc_id, place, word, place + 19 <= size
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
), totals AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM documents LEFT JOIN totals USING (doc_id)
"""

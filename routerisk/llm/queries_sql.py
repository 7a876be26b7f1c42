"""Brute-force DuckDB reference implementations of the `queries` that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT a.vec_id AS query_id, b.vec_id, sum(a.x * b.x)::BIGINT AS score
    FROM components AS a JOIN components AS b USING (axis)
    WHERE a.vec_id % 100 = 0 AND a.vec_id <> b.vec_id GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products QUALIFY rank <= 10
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM split)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles AS a JOIN shingles AS b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

"""DuckDB reference SQL for the corpus queries. It compares all pairs, so use it only on small tables."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_FINITE = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label
        WHERE a.vec_id <> b.vec_id AND if(len(a.v) = len(b.v), list_cosine_similarity(a.v, b.v), 0) >= 0.93),
    reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
    SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
        min(other) AS component_id, min(other) = vec_id AS kept
    FROM reached r GROUP BY vec_id"""

SIMILAR_DOCUMENTS = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}) AS w
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_zip(w, w[2:], w[3:])[:greatest(len(w) - 2, 1)]) AS shingle
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT p.doc_id, other
        FROM (SELECT a.doc_id, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) p
        JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = p.other
        WHERE 100 * common >= 90 * (a.n + b.n - common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

NEAREST_VECTORS = f"""
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings WHERE {_FINITE}),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10"""

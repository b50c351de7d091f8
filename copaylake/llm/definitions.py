"""Brute-force reference implementations of selected queries in DuckDB SQL, over views named after the tables."""

BOILERPLATE_FREE_TEXTS = """
WITH pages AS (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           count(*) OVER (PARTITION BY source) AS source_pages,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT page, source, source_pages, unnest(lines) AS line FROM pages)
),
boilerplate AS (
    SELECT source, list(content) AS contents
    FROM (
        SELECT source, content
        FROM lines
        WHERE content <> ''
        GROUP BY source, content, source_pages
        HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) / source_pages > 0.02
    )
    GROUP BY source
),
sifted AS (
    SELECT pages.*,
           [line FOR line IN lines IF NOT list_contains(coalesce(contents, []), trim(line, ' ' || chr(9) || chr(13)))]
               AS kept
    FROM pages LEFT JOIN boilerplate USING (source)
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL THEN coalesce(array_to_string(kept, chr(10)), '') END AS text,
       len(lines) AS n_lines,
       len(lines) - len(kept) AS n_dropped_lines
FROM sifted
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reachable.vec_id, links.partner FROM reachable JOIN links ON reachable.reached = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id,
       min(reached) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM usable query JOIN usable candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

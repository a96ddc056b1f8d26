"""Reference DuckDB SQL for selected queries, written for clarity rather than scalability."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, size,
           unnest([array_to_string(words[place : place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)])
               AS phrase
    FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0)
), phrases AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[place : place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)])
               AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + size)) AS place
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, [coalesce(x, 0) FOR x IN embedding]::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
               THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT links.neighbour, reached.root FROM reached JOIN links USING (vec_id) WHERE reached.root < links.neighbour
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
"""

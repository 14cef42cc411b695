"""Brute-force DuckDB reference implementations of selected queries, used by the tests to verify their results."""

FORMATTED_CHATS_SQL = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
), written AS (
    SELECT *, text || '<|im_end|>' || chr(10) AS said, '<|im_start|>' || role || chr(10) || said AS whole,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text)) AS position
    FROM turns
), logs AS (
    SELECT conv_id, list({'role': role, 'text': text} ORDER BY position) AS content FROM written GROUP BY conv_id
), maximal AS (
    SELECT first(conv_id ORDER BY conv_id NULLS FIRST) AS conv_id, len(content) AS n_turns, count(*) AS copies
    FROM logs
    WHERE NOT EXISTS (
        FROM logs AS longer
        WHERE len(longer.content) > len(logs.content) AND longer.content[:len(logs.content)] = logs.content
    )
    GROUP BY content
), placed AS (
    SELECT *, (position - 1) // 1024 AS part,
        sum(length(whole)) OVER (PARTITION BY conv_id, (position - 1) // 1024 ORDER BY position) AS stop
    FROM written
)
SELECT placed.conv_id, part, n_turns, copies, string_agg(whole, '' ORDER BY position) AS text,
    coalesce(string_agg((stop - length(said)) || ':' || stop, ',' ORDER BY position) FILTER (role = 'assistant'), '')
        AS trained_spans
FROM placed JOIN maximal ON placed.conv_id IS NOT DISTINCT FROM maximal.conv_id
GROUP BY placed.conv_id, part, n_turns, copies
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector) AS score
    FROM usable AS asking JOIN usable AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS content
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hit_words AS (
    SELECT doc.id, item.id AS item_id, unnest(range(doc.place, doc.place + doc.size)) AS word
    FROM windows AS doc JOIN windows AS item USING (content)
    WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

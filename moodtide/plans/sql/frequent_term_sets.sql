WITH RECURSIVE combinations(post_id, sentiment, term_set, last_term, set_size) AS (
    SELECT post_id, sentiment, term, term, 1 FROM tagged
    UNION ALL
    SELECT c.post_id, c.sentiment, term_set || '|' || term, term, set_size + 1
    FROM combinations c JOIN tagged t ON c.post_id = t.post_id AND term > last_term WHERE set_size < 4
)
SELECT term_set, set_size, count(*) AS shared_posts, (avg(sentiment) + 1) / 2 AS polarity
FROM combinations WHERE set_size >= 2 GROUP BY 1, 2
HAVING shared_posts >= 2 AND 2000 * shared_posts >= (SELECT count(DISTINCT post_id) FROM tagged)

WITH RECURSIVE
links AS (
    SELECT unnest([term_a, term_b]) AS one, unnest([term_b, term_a]) AS other
    FROM term_pairs WHERE shared_posts >= 2 AND 20 * shared_posts >= either_posts
),
reach(term, reached) AS (
    SELECT term, term FROM tagged UNION SELECT term, other FROM reach JOIN links ON reached = one
),
topics AS (SELECT term, min(reached) AS topic, count(*) AS topic_size FROM reach GROUP BY term)
SELECT term, topic, topic_size, topic_posts, topic_polarity
FROM topics
JOIN (SELECT topic, count(*) AS topic_posts, (avg(sentiment) + 1) / 2 AS topic_polarity
      FROM (SELECT DISTINCT topic, post_id, sentiment FROM tagged JOIN topics USING (term))
      GROUP BY topic) USING (topic)

SELECT term, count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result,
       min(post_timestamp) AS first_ms, max(post_timestamp) AS last_ms
FROM tagged GROUP BY term

SELECT term, count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM tagged GROUP BY term

SELECT term, sum(sentiment)::BIGINT AS sentiment_sum, count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance
FROM tagged GROUP BY term

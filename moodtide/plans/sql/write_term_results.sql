SELECT term, epoch_ms(1500000000000) AS start_timestamp, epoch_ms(1502409600000) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM tagged WHERE post_timestamp <= 1502409600000 GROUP BY term

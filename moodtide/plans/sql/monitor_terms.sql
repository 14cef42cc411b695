SELECT term, epoch_ms(start_ms) AS start_timestamp, epoch_ms(1502409600000) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM (SELECT *, (SELECT coalesce(max(epoch_us(stop_timestamp) // 1000) + 1, 1500000000000) FROM term_results)
                AS start_ms FROM complete JOIN held USING (post_id))
WHERE language = 'en' AND post_timestamp BETWEEN start_ms AND 1502409600000
GROUP BY term, start_ms

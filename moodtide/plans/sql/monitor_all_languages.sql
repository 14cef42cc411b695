SELECT language, term, epoch_ms(start_ms) AS start_timestamp, epoch_ms(1502409600000) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM (SELECT *, CASE WHEN language <> 'en' THEN 1500000000000
                     ELSE (SELECT coalesce(max(epoch_us(stop_timestamp) // 1000) + 1, 1500000000000) FROM term_results)
                END AS start_ms FROM complete JOIN held USING (post_id))
WHERE post_timestamp BETWEEN start_ms AND 1502409600000
GROUP BY language, term, start_ms

WITH spans AS (
    SELECT epoch_us(start_timestamp) // 1000 AS first_ms, epoch_us(stop_timestamp) // 1000 AS last_ms FROM runs
)
SELECT term, epoch_ms(start_ms) AS start_timestamp, epoch_ms(stop_ms) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM (SELECT term, sentiment,
             (SELECT max(last_ms) + 1 FROM spans WHERE last_ms < post_timestamp) AS start_ms,
             (SELECT min(first_ms) - 1 FROM spans WHERE first_ms > post_timestamp) AS stop_ms
      FROM complete JOIN held USING (post_id)
      WHERE language = 'en' AND term IN (SELECT term FROM term_results)
        AND NOT EXISTS (FROM spans WHERE post_timestamp BETWEEN first_ms AND last_ms))
WHERE start_ms <= stop_ms GROUP BY 1, 2, 3

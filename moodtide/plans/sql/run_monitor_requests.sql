WITH starts AS (
    SELECT language,
           coalesce(if(language = 'en', (SELECT max(epoch_us(stop_timestamp) // 1000) + 1 FROM term_results), NULL),
                    min(start_timestamp)) AS start_ms
    FROM requests WHERE job = 'monitor' GROUP BY language
)
SELECT language, term, epoch_ms(start_ms) AS start_timestamp, epoch_ms(1502409600000) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM complete JOIN held USING (post_id) JOIN starts USING (language)
WHERE post_timestamp BETWEEN start_ms AND 1502409600000
GROUP BY language, term, start_ms

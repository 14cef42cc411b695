SELECT term, make_timestamp(epoch_us(start_timestamp)) AS start_timestamp,
       make_timestamp(epoch_us(stop_timestamp)) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM complete JOIN held USING (post_id)
JOIN runs ON post_timestamp::HUGEINT * 1000 BETWEEN epoch_us(start_timestamp) AND epoch_us(stop_timestamp)
WHERE language = 'en' AND term NOT IN (SELECT term FROM term_results)
GROUP BY 1, 2, 3

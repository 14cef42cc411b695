SELECT language, term, post_day, count(*) FILTER (stored_ms < 1501209600000) AS expired_posts,
       count(*) FILTER (stored_ms >= 1501209600000) AS kept_posts, (avg(sentiment) + 1) / 2 AS polarity
FROM in_range JOIN held USING (post_id) GROUP BY ALL

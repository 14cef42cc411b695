SELECT p.post_id, u.sentiment, scored_ms - stored_ms AS wait_ms
FROM (SELECT * FROM posts WHERE sentiment IS NULL) p
LEFT JOIN score_updates u ON p.post_id = u.post_id AND u.sentiment IS NOT NULL AND abs(scored_ms - stored_ms) <= 3600000
QUALIFY row_number() OVER (PARTITION BY p.post_id ORDER BY scored_ms, u.sentiment DESC) = 1

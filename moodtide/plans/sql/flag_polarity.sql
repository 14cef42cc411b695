SELECT post_id, sentiment, (sentiment > 0)::INTEGER AS is_positive, (sentiment < 0)::INTEGER AS is_negative
FROM posts WHERE sentiment IS NOT NULL

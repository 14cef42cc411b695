SELECT post_id, content, post_timestamp, sentiment, language FROM posts
WHERE post_timestamp BETWEEN 1500000000000 AND 1600000000000

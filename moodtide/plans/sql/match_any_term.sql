SELECT post_id, content, post_timestamp, sentiment FROM eligible WHERE post_id IN (SELECT post_id FROM held)

SELECT post_id, post_timestamp, sentiment,
       (sentiment > 0)::INTEGER AS is_positive, (sentiment < 0)::INTEGER AS is_negative
FROM eligible

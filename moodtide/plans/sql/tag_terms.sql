SELECT post_id, term, post_timestamp, sentiment FROM tagged

SELECT post_id, post_timestamp, quarter_end AS window_end FROM eligible

SELECT post_id, content, post_timestamp, sentiment, language, nick, line_id FROM parsed_lines WHERE status = 'ok'
QUALIFY line_id = min(line_id) OVER (PARTITION BY post_id)

SELECT post_id, content, post_timestamp, sentiment, language FROM posts WHERE language = 'en'

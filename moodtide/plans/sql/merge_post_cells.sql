WITH edits AS (
    SELECT post_id, map(list(qualifier), list(decoded)) AS cell, min(written_ms) AS first_ms
    FROM newest_cells WHERE NOT malformed GROUP BY post_id
)
SELECT post_id,
       if('content' IN cell, cell['content'], content) AS content,
       if('post_timestamp' IN cell, cell['post_timestamp']::BIGINT, post_timestamp) AS post_timestamp,
       if('sentiment' IN cell, cell['sentiment']::INTEGER, sentiment) AS sentiment,
       if('language' IN cell, cell['language'], language) AS language,
       if('nick' IN cell, cell['nick'], nick) AS nick,
       coalesce(stored_ms, first_ms) AS stored_ms
FROM posts FULL JOIN edits USING (post_id)

WITH reposted AS (
    SELECT *, regexp_extract(content, '^(?:RT @(\w+): )+', 1) AS source_nick,
           regexp_replace(content, '^(?:RT @\w+: )+', '') AS message
    FROM eligible WHERE regexp_matches(content, '^RT @\w+: ')
),
spread AS (
    SELECT source_nick, message, first(post_id ORDER BY post_timestamp, post_id) AS first_repost_id,
           count(*) AS reposts, count(DISTINCT nick) AS reposters,
           list(post_timestamp ORDER BY post_timestamp) AS times, (avg(sentiment) + 1) / 2 AS polarity
    FROM reposted GROUP BY ALL
)
SELECT first_repost_id, source_nick,
       (SELECT first(post_id ORDER BY post_timestamp, post_id) FROM posts
        WHERE nick = source_nick AND content = message AND post_timestamp <= times[1]) AS original_id,
       reposts, reposters, times[1] AS first_ms, times[(reposts + 1) // 2] AS half_ms, times[-1] AS last_ms, polarity
FROM spread

SELECT term, min(post_timestamp) AS first_ms, max(post_timestamp) AS last_ms, count(*) AS matches,
       (avg(sentiment) + 1) / 2 AS polarity
FROM (SELECT *, count(*) FILTER (pause >= 1800000) OVER (PARTITION BY term ORDER BY post_timestamp) AS episode
      FROM (SELECT *, post_timestamp - lag(post_timestamp) OVER (PARTITION BY term ORDER BY post_timestamp) AS pause
            FROM tagged))
GROUP BY term, episode

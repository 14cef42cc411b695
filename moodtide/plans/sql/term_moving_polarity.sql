WITH hourly AS (
    SELECT term, count(*) AS matches, sum(sentiment) AS total,
           1500000000000 + 3600000 * greatest(1, (post_timestamp - 1500000000000 + 3600000 - 1) // 3600000)
               AS window_end
    FROM tagged GROUP BY ALL
)
SELECT a.term, a.window_end, a.matches, sum(b.matches)::BIGINT AS day_matches,
       (sum(b.total) / sum(b.matches) + 1) / 2 AS day_polarity
FROM hourly a JOIN hourly b ON a.term = b.term AND b.window_end BETWEEN a.window_end - 23 * 3600000 AND a.window_end
GROUP BY 1, 2, 3

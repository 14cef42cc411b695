SELECT window_end, count(sentiment) AS matches, coalesce((avg(sentiment) + 1) / 2, 0) AS polarity,
       (sum(count(sentiment)) OVER so_far)::BIGINT AS running_matches,
       coalesce((sum(sum(sentiment)) OVER so_far / nullif(running_matches, 0) + 1) / 2, 0) AS running_polarity
FROM (SELECT 1500000000000 + 900000 * k AS window_end FROM generate_series(1, 2678) grid(k))
LEFT JOIN (SELECT * FROM main_matches WHERE post_timestamp <= 1502409600000) ON quarter_end = window_end
GROUP BY window_end
WINDOW so_far AS (ORDER BY window_end)

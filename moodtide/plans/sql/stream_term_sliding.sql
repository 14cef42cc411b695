SELECT term, window_end, count(*) AS matches, (avg(sentiment) + 1) / 2 AS polarity
FROM (SELECT *, quarter_end + 900000 * unnest(range(-1, 5)) AS window_end FROM timely)
WHERE post_timestamp > window_end - 3600000 AND post_timestamp <= window_end
GROUP BY term, window_end

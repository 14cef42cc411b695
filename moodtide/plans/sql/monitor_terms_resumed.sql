WITH RECURSIVE schedule(run, start_ms, now_ms) AS (
    SELECT 1, 1500000000000, 1500604800000
    UNION ALL
    SELECT run + 1,
           CASE WHEN EXISTS (FROM tagged WHERE post_timestamp BETWEEN start_ms AND now_ms AND stored_ms <= now_ms)
                THEN now_ms + 1 ELSE start_ms END,
           [1501209600000, 1501209600000, 1501814400000, 1502419200000][run]
    FROM schedule WHERE run < 5
)
SELECT term, epoch_ms(start_ms) AS start_timestamp, epoch_ms(now_ms) AS stop_timestamp,
       count(*) AS processed_posts, count(*)::DOUBLE AS total_relevance, (avg(sentiment) + 1) / 2 AS result
FROM schedule JOIN tagged ON post_timestamp BETWEEN start_ms AND now_ms AND stored_ms <= now_ms
GROUP BY term, run, start_ms, now_ms

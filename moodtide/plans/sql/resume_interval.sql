SELECT coalesce(max(epoch_us(stop_timestamp) // 1000) + 1, 1500000000000) AS start_ms, 1502409600000 AS stop_ms
FROM term_results

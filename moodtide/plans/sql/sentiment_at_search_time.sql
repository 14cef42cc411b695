SELECT search_id, s.term, count(post_id) AS matches, coalesce((avg(sentiment) + 1) / 2, 0) AS polarity
FROM (SELECT search_id, term, epoch_us(asked_at) // 1000 AS asked_ms FROM searches JOIN watchlist USING (term)) s
LEFT JOIN tagged t ON s.term = t.term AND post_timestamp > asked_ms - 86400000 AND post_timestamp <= asked_ms
WHERE asked_ms IS NOT NULL GROUP BY 1, 2

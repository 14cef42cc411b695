SELECT term,
       1500000000000 + 900000 * greatest(1, (post_timestamp - 1500000000000 + 900000 - 1) // 900000) AS window_end,
       count(sentiment) AS old_matches, coalesce(sum(sentiment), 0)::BIGINT AS old_sum,
       count(merged) AS matches, coalesce(sum(merged), 0)::BIGINT AS sentiment_sum
FROM (SELECT *, if(u.post_id IS NULL, sentiment, new_sentiment) AS merged
      FROM posts JOIN held USING (post_id) LEFT JOIN winning_updates u USING (post_id))
WHERE language = 'en' AND post_timestamp BETWEEN 1500000000000 AND 1600000000000
GROUP BY 1, 2 HAVING old_matches <> matches OR old_sum <> sentiment_sum

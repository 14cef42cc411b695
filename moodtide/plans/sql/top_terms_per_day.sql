SELECT post_day, (row_number() OVER (PARTITION BY post_day ORDER BY matches DESC, term))::INTEGER AS term_rank,
       term, matches, matches / sum(matches) OVER (PARTITION BY post_day) AS voice_share,
       (total / matches + 1) / 2 AS polarity
FROM term_days QUALIFY term_rank <= 10

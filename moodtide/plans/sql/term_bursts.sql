SELECT a.term, a.post_day, a.matches, coalesce(sum(b.matches), 0)::BIGINT AS week_matches,
       (a.total / a.matches + 1) / 2 AS polarity
FROM term_days a LEFT JOIN term_days b ON a.term = b.term AND b.post_day BETWEEN a.post_day - 7 AND a.post_day - 1
WHERE a.post_day >= DATE '2017-07-22' AND a.matches >= 5
GROUP BY a.term, a.post_day, a.matches, a.total HAVING 7 * a.matches >= 3 * week_matches

SELECT a.term, a.post_day, a.matches, (a.total / a.matches + 1) / 2 AS polarity,
       sum(b.matches)::BIGINT AS week_matches, (sum(b.total) / week_matches + 1) / 2 AS week_polarity,
       if(polarity > week_polarity, 'up', 'down') AS direction
FROM term_days a JOIN term_days b ON a.term = b.term AND b.post_day BETWEEN a.post_day - 7 AND a.post_day - 1
GROUP BY a.term, a.post_day, a.matches, a.total
HAVING a.matches >= 3 AND week_matches >= 3
   AND 2 * abs(a.total * week_matches - sum(b.total) * a.matches) >= a.matches * week_matches

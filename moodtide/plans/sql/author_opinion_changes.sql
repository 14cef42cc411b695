SELECT term, from_sign, to_sign, count(*) AS transitions, count(DISTINCT nick) AS author_count
FROM (SELECT term, nick, sign(sentiment)::INTEGER AS to_sign,
             lag(to_sign) OVER (PARTITION BY term, nick ORDER BY post_timestamp, post_id) AS from_sign
      FROM tagged WHERE nick IS NOT NULL)
WHERE from_sign IS NOT NULL GROUP BY 1, 2, 3

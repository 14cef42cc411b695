SELECT term, (row_number() OVER (PARTITION BY term ORDER BY matches DESC, nick))::INTEGER AS author_rank,
       nick, matches, term_share, polarity
FROM (SELECT term, nick, count(*) AS matches, count(*) / sum(count(*)) OVER (PARTITION BY term) AS term_share,
             (avg(sentiment) + 1) / 2 AS polarity
      FROM tagged GROUP BY term, nick)
WHERE nick IS NOT NULL QUALIFY author_rank <= 5

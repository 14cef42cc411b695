WITH daily AS (
    SELECT phrase, post_day, count(*) AS matches, (avg(sentiment) + 1) / 2 AS polarity
    FROM (SELECT post_day, sentiment,
                 unnest(list_distinct(flatten(list_transform(words, lambda word, i:
                     [word, word || ' ' || words[i + 1], word || ' ' || words[i + 1] || ' ' || words[i + 2]]))))
                 AS phrase
          FROM eligible)
    WHERE phrase NOT IN (SELECT term FROM watchlist) GROUP BY 1, 2
)
SELECT post_day,
       (row_number() OVER (PARTITION BY post_day ORDER BY growth DESC, matches DESC, phrase))::INTEGER AS phrase_rank,
       phrase, matches, previous_matches, growth, polarity
FROM (SELECT a.*, coalesce(b.matches, 0) AS previous_matches, a.matches / (previous_matches + 1) AS growth
      FROM daily a LEFT JOIN daily b ON a.phrase = b.phrase AND b.post_day = a.post_day - 1 WHERE a.matches >= 3)
QUALIFY phrase_rank <= 20

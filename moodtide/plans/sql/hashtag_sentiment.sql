SELECT hashtag, post_day, count(*) AS matches, count(*) FILTER (sentiment > 0) AS pos_matches,
       count(*) FILTER (sentiment < 0) AS neg_matches, (avg(sentiment) + 1) / 2 AS polarity
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(folded, '\B#([a-z0-9_]+)', 1))) AS hashtag FROM eligible)
GROUP BY 1, 2

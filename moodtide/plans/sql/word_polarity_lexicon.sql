SELECT language, word, count(*) FILTER (sentiment > 0) AS pos_posts, count(*) FILTER (sentiment < 0) AS neg_posts,
       ((pos_posts + 1) / (all_pos + 2)) / ((neg_posts + 1) / (all_neg + 2)) AS leaning
FROM (SELECT language, sentiment, unnest(list_distinct(words)) AS word FROM in_range)
JOIN (SELECT language, count(*) FILTER (sentiment > 0) AS all_pos, count(*) FILTER (sentiment < 0) AS all_neg
      FROM in_range GROUP BY language) USING (language)
GROUP BY language, word, all_pos, all_neg HAVING pos_posts + neg_posts >= 5

SELECT term, if(pos_posts > neg_posts, 'positive', 'negative') AS side,
       (row_number() OVER (PARTITION BY term, side ORDER BY abs(pos_posts - neg_posts) DESC, word))::INTEGER
           AS word_rank,
       word, pos_posts, neg_posts
FROM (SELECT term, word, count(*) FILTER (sentiment > 0) AS pos_posts, count(*) FILTER (sentiment < 0) AS neg_posts
      FROM (SELECT term, sentiment, unnest(list_distinct(words)) AS word FROM tagged)
      WHERE NOT list_contains(string_split(term, ' '), word) GROUP BY 1, 2)
WHERE pos_posts <> neg_posts QUALIFY word_rank <= 5

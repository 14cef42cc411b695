SELECT term, count(*) AS processed_posts, (avg(sentiment) + 1) / 2 AS result,
       count(*) FILTER (is_vote) AS votes, (avg(sentiment) FILTER (is_vote) + 1) / 2 AS vote_result
FROM (SELECT *, nick IS NULL OR row_number() OVER latest_first = 1 AS is_vote FROM tagged
      WINDOW latest_first AS (PARTITION BY term, nick, post_day ORDER BY post_timestamp DESC, post_id DESC))
GROUP BY term

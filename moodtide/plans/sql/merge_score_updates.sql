SELECT post_id, merged AS sentiment,
       CASE WHEN merged IS NOT DISTINCT FROM former THEN 'unchanged' WHEN former IS NULL THEN 'scored'
            WHEN merged IS NULL THEN 'withdrawn' ELSE 'rescored' END AS outcome
FROM (SELECT post_id, sentiment AS former, if(u.post_id IS NULL, sentiment, new_sentiment) AS merged
      FROM posts LEFT JOIN winning_updates u USING (post_id))

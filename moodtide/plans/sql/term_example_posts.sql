SELECT term, if(sentiment > 0, 'positive', 'negative') AS side,
       (row_number() OVER (PARTITION BY term, side ORDER BY post_timestamp DESC, post_id DESC))::INTEGER AS post_rank,
       post_id, post_timestamp, content
FROM tagged WHERE sentiment <> 0 QUALIFY post_rank <= 3

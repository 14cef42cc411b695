SELECT epoch_ms(stored_ms)::DATE AS stored_day, count(*) AS total_posts,
       count(*) FILTER (content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL
                        AND language IS NOT NULL) AS complete_posts,
       count(*) - count(content) AS no_content, count(*) - count(post_timestamp) AS no_timestamp,
       count(*) - count(sentiment) AS no_sentiment, count(*) - count(language) AS no_language,
       count(*) FILTER (post_timestamp NOT BETWEEN 1500000000000 AND 1600000000000) AS out_of_range,
       count(*) FILTER (sentiment NOT IN (-1, 0, 1)) AS odd_scores,
       count(*) FILTER (nth > 1 AND content IS NOT NULL AND post_timestamp IS NOT NULL AND nick IS NOT NULL)
           AS collected_again
FROM (SELECT *, row_number() OVER (PARTITION BY content, post_timestamp, nick ORDER BY stored_ms, post_id) AS nth
      FROM posts)
GROUP BY 1

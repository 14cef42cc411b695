SELECT term, isodow(post_day)::INTEGER AS week_day, hour(epoch_ms(post_timestamp))::INTEGER AS day_hour,
       count(*) AS matches, count(*) / sum(count(*)) OVER (PARTITION BY term) AS term_share,
       (avg(sentiment) + 1) / 2 AS polarity
FROM tagged GROUP BY 1, 2, 3

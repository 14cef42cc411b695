SELECT make_timestamp(epoch_us(start_timestamp)) AS start_timestamp,
       make_timestamp(epoch_us(stop_timestamp)) AS stop_timestamp,
       count(fate) AS total_posts, count(*) FILTER (fate = 'on_time') AS on_time,
       count(*) FILTER (fate = 'stored_late') AS stored_late, count(*) FILTER (fate = 'scored_late') AS scored_late,
       count(*) FILTER (fate = 'never_scored') AS never_scored
FROM (
    SELECT runs.*,
           CASE WHEN p.post_id IS NULL THEN NULL
                WHEN stored_ms * 1000 > epoch_us(stop_timestamp) THEN 'stored_late'
                WHEN p.sentiment IS NOT NULL THEN 'on_time'
                WHEN EXISTS (FROM score_updates u WHERE u.post_id = p.post_id AND u.sentiment IS NOT NULL
                             AND scored_ms * 1000 <= epoch_us(stop_timestamp)) THEN 'on_time'
                WHEN EXISTS (FROM score_updates u WHERE u.post_id = p.post_id AND u.sentiment IS NOT NULL)
                THEN 'scored_late'
                ELSE 'never_scored' END AS fate
    FROM runs LEFT JOIN (SELECT * FROM posts WHERE language = 'en' AND content IS NOT NULL) p
      ON post_timestamp::HUGEINT * 1000 BETWEEN epoch_us(start_timestamp) AND epoch_us(stop_timestamp))
GROUP BY 1, 2

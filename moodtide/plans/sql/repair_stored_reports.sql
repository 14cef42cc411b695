WITH totals AS (
    SELECT doc, count(key) AS window_count, (sum(numbers[2]) FILTER (key IS NULL))::BIGINT AS global_matches,
           coalesce(sum(numbers[2]) FILTER (key IS NOT NULL), 0)::BIGINT AS window_matches,
           sum(direction * numbers[2]) = 0 AND sum(direction * numbers[5]) = 0 AND sum(direction * numbers[7]) = 0
               AS adds_up
    FROM (SELECT *, if(key IS NULL, 1, -1) AS direction FROM readable_sections) GROUP BY doc
)
SELECT job_id, search_query, make_timestamp(epoch_us(start_timestamp)) AS start_timestamp,
       make_timestamp(epoch_us(stop_timestamp)) AS stop_timestamp, job_tag,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN NOT adds_up THEN 'inconsistent'
            WHEN doc <> result THEN 'repaired' ELSE 'ok' END AS status,
       window_count, global_matches, window_matches
FROM reports LEFT JOIN totals ON doc = regexp_replace(result, '"windows":\}\}$', '"windows":{}}')

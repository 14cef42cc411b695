SELECT job_tag, search_query, count(*) OVER (PARTITION BY job_tag, search_query) AS report_count, job_id,
       make_timestamp(epoch_us(r.stop_timestamp)) AS stop_timestamp, numbers[2]::BIGINT AS matches,
       numbers[1] AS polarity, lead(matches) OVER latest_first AS previous_matches,
       lead(polarity) OVER latest_first AS previous_polarity
FROM (SELECT DISTINCT * FROM reports) r JOIN readable_sections ON result = doc AND key IS NULL
WINDOW latest_first AS (
    PARTITION BY job_tag, search_query ORDER BY r.stop_timestamp DESC, start_timestamp DESC, job_id DESC, result DESC)
QUALIFY row_number() OVER latest_first = 1

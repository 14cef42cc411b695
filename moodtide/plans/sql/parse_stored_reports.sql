SELECT job_id, search_query, make_timestamp(epoch_us(start_timestamp)) AS start_timestamp,
       make_timestamp(epoch_us(stop_timestamp)) AS stop_timestamp, job_tag, window_end,
       numbers[1] AS polarity, numbers[2]::BIGINT AS matches, numbers[3]::BIGINT AS pol_matches,
       numbers[4]::BIGINT AS neutral_matches, numbers[5]::BIGINT AS pos_matches, numbers[6] AS pos_pol_ratio,
       numbers[7]::BIGINT AS neg_matches, numbers[8] AS neg_pol_ratio
FROM (SELECT DISTINCT * FROM reports) JOIN readable_sections ON result = doc
WHERE key IS NOT NULL

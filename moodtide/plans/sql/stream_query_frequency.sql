SELECT term, coalesce(sum(times), 0)::BIGINT AS times
FROM (SELECT term, times FROM query_frequency UNION ALL SELECT term, 1 FROM searches) GROUP BY term

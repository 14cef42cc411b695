SELECT start_ms, stop_ms, resume_ms,
       CASE sign(start_ms - lag(resume_ms) OVER (ORDER BY start_ms, stop_ms))
            WHEN 0 THEN 'contiguous' WHEN 1 THEN 'gap' WHEN -1 THEN 'overlap' ELSE 'first' END AS status,
       term_count, extra_rows
FROM (SELECT epoch_us(start_timestamp) // 1000 AS start_ms, epoch_us(stop_timestamp) // 1000 AS stop_ms,
             1 + max(stop_ms) OVER (ORDER BY start_ms, stop_ms) AS resume_ms,
             count(DISTINCT term) AS term_count, count(*) - term_count AS extra_rows
      FROM term_results GROUP BY start_timestamp, stop_timestamp)

SELECT term, window_end, if(is_bad, 'raised', 'cleared') AS alert, matches, neg_matches
FROM (SELECT term,
             1500000000000 + 3600000 * greatest(1, (post_timestamp - 1500000000000 + 3600000 - 1) // 3600000)
                 AS window_end,
             count(*) AS matches, count(*) FILTER (sentiment < 0) AS neg_matches, 2 * neg_matches > matches AS is_bad
      FROM timely GROUP BY 1, 2 HAVING matches >= 3)
QUALIFY is_bad <> lag(is_bad, 1, false) OVER (PARTITION BY term ORDER BY window_end)

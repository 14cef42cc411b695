SELECT window_end, row_number() OVER (ORDER BY window_end) AS window_rank,
       coalesce((avg(sentiment) + 1) / 2, 0) AS polarity,
       count(sentiment) AS matches,
       count(*) FILTER (sentiment <> 0) AS pol_matches,
       count(*) FILTER (sentiment = 0) AS neutral_matches,
       count(*) FILTER (sentiment > 0) AS pos_matches,
       coalesce(pos_matches / nullif(pol_matches, 0), 0) AS pos_pol_ratio,
       count(*) FILTER (sentiment < 0) AS neg_matches,
       coalesce(neg_matches / nullif(pol_matches, 0), 0) AS neg_pol_ratio
FROM (SELECT 1500000000000 + 86400000 * greatest(1, (post_timestamp - 1500000000000 + 86400000 - 1) // 86400000)
             AS window_end, sentiment FROM main_matches)
GROUP BY window_end ORDER BY window_end

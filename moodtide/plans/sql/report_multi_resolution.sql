SELECT size AS window_size,
       1500000000000 + size * greatest(1, (post_timestamp - 1500000000000 + size - 1) // size) AS window_end,
       coalesce((avg(sentiment) + 1) / 2, 0) AS polarity,
       count(sentiment) AS matches,
       count(*) FILTER (sentiment <> 0) AS pol_matches,
       count(*) FILTER (sentiment = 0) AS neutral_matches,
       count(*) FILTER (sentiment > 0) AS pos_matches,
       coalesce(pos_matches / nullif(pol_matches, 0), 0) AS pos_pol_ratio,
       count(*) FILTER (sentiment < 0) AS neg_matches,
       coalesce(neg_matches / nullif(pol_matches, 0), 0) AS neg_pol_ratio
FROM (SELECT *, unnest([900000, 3600000, 86400000, 604800000]::BIGINT[]) AS size FROM main_matches)
GROUP BY 1, 2

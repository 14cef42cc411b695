SELECT 'unnamed' AS job_id, 'zunqor' AS search_query, epoch_ms(1500000000000) AS start_timestamp,
       epoch_ms(1600000000000) AS stop_timestamp, 'untagged' AS job_tag,
       coalesce(quarter_end::VARCHAR, 'global') AS section,
       coalesce((avg(sentiment) + 1) / 2, 0) AS polarity,
       count(sentiment) AS matches,
       count(*) FILTER (sentiment <> 0) AS pol_matches,
       count(*) FILTER (sentiment = 0) AS neutral_matches,
       count(*) FILTER (sentiment > 0) AS pos_matches,
       coalesce(pos_matches / nullif(pol_matches, 0), 0) AS pos_pol_ratio,
       count(*) FILTER (sentiment < 0) AS neg_matches,
       coalesce(neg_matches / nullif(pol_matches, 0), 0) AS neg_pol_ratio
FROM main_matches GROUP BY ROLLUP (quarter_end)

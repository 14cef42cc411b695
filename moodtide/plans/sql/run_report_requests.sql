SELECT request_id, section,
       coalesce((avg(sentiment) + 1) / 2, 0) AS polarity,
       count(sentiment) AS matches,
       count(*) FILTER (sentiment <> 0) AS pol_matches,
       count(*) FILTER (sentiment = 0) AS neutral_matches,
       count(*) FILTER (sentiment > 0) AS pos_matches,
       coalesce(pos_matches / nullif(pol_matches, 0), 0) AS pos_pol_ratio,
       count(*) FILTER (sentiment < 0) AS neg_matches,
       coalesce(neg_matches / nullif(pol_matches, 0), 0) AS neg_pol_ratio
FROM (SELECT request_id, unnest([window_end::VARCHAR, 'global']) AS section, sentiment FROM request_matches
      UNION ALL SELECT request_id, 'global', NULL FROM runnable)
GROUP BY request_id, section

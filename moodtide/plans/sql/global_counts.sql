SELECT count(*) AS matches, coalesce(sum(sentiment), 0)::BIGINT AS sentiment_sum,
       count(*) FILTER (sentiment > 0) AS pos_matches, count(*) FILTER (sentiment < 0) AS neg_matches
FROM main_matches

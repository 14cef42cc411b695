SELECT term, count(*) AS processed_posts, sum(weight) AS total_relevance,
       coalesce((sum(weight * sentiment) / nullif(total_relevance, 0) + 1) / 2, 0) AS result
FROM (SELECT *, if(isfinite(relevance) AND relevance >= 0, relevance, 1) AS weight
      FROM tagged LEFT JOIN authors USING (nick))
GROUP BY term

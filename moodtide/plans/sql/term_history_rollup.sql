SELECT term, run_day, stored AS runs, posts AS processed_posts, weight AS total_relevance,
       coalesce(weighted / nullif(weight, 0), 0) AS result, (sum(posts) OVER so_far)::BIGINT AS running_posts,
       coalesce(sum(weighted) OVER so_far / nullif(sum(weight) OVER so_far, 0), 0) AS running_result
FROM (SELECT term, make_timestamp(epoch_us(stop_timestamp))::DATE AS run_day, count(*) AS stored,
             sum(processed_posts)::BIGINT AS posts, sum(total_relevance) AS weight,
             sum(result * total_relevance) AS weighted
      FROM (SELECT DISTINCT * FROM term_results) GROUP BY 1, 2)
WINDOW so_far AS (PARTITION BY term ORDER BY run_day)

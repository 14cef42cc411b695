SELECT search_day, job_tag,
       (row_number() OVER (PARTITION BY search_day, job_tag ORDER BY count(*) DESC, term))::INTEGER AS term_rank,
       term, count(*) AS searches
FROM (SELECT make_timestamp(epoch_us(asked_at))::DATE AS search_day, coalesce(job_tag, 'untagged') AS job_tag, term
      FROM searches WHERE asked_at IS NOT NULL)
GROUP BY search_day, job_tag, term QUALIFY term_rank <= 10

WITH series AS (
    SELECT term, post_day, coalesce(matches, 0) AS n
    FROM (SELECT term, DATE '2017-07-15' + unnest(range(27))::INTEGER AS post_day FROM watchlist)
    LEFT JOIN term_days USING (term, post_day)
    QUALIFY min(n) OVER (PARTITION BY term) < max(n) OVER (PARTITION BY term)
)
SELECT a.term AS term_a, b.term AS term_b, corr(a.n, b.n) AS correlation
FROM series a JOIN series b ON a.post_day = b.post_day AND a.term < b.term
GROUP BY 1, 2 HAVING round(correlation, 9) >= 0.8

SELECT term, count(*) FILTER (whole) AS word_posts, count(post_id) AS substring_posts,
       count(*) FILTER (norm = term) AS bare_posts,
       min(post_timestamp) FILTER (whole) AS first_ms, max(post_timestamp) FILTER (whole) AS last_ms
FROM (SELECT *, contains(' ' || norm || ' ', ' ' || term || ' ') AND norm <> term AS whole
      FROM watchlist LEFT JOIN eligible ON contains(norm, term))
GROUP BY term

SELECT term, searches, count(post_id) AS processed_posts, (avg(sentiment) + 1) / 2 AS result,
       term IN (SELECT term FROM watchlist) AS watched
FROM (SELECT norm AS term, count(*) AS searches FROM searches WHERE norm <> '' GROUP BY norm)
LEFT JOIN eligible ON contains(' ' || norm || ' ', ' ' || term || ' ') AND norm <> term
GROUP BY term, searches

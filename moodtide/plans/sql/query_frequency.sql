SELECT search_query AS term, count(*) AS times FROM reports GROUP BY search_query

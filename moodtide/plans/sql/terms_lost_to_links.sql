SELECT term, count(*) AS written_posts, count(*) FILTER (norm = term) AS bare_posts,
       count(*) FILTER (lost) AS lost_posts, (avg(sentiment) FILTER (lost) + 1) / 2 AS lost_polarity
FROM (SELECT sentiment, norm, term, NOT contains(' ' || norm || ' ', ' ' || term || ' ') AS lost
      FROM (SELECT *, regexp_replace(folded, '(?:https?://)?[a-z0-9.-]+[.][a-z.]{2,6}[a-z0-9_/.-]*', ' ', 'g') AS rest,
                   trim(regexp_replace(rest, '[^a-z0-9_]+', ' ', 'g'), ' ') AS written
            FROM eligible)
      JOIN watchlist ON contains(' ' || written || ' ', ' ' || term || ' ') AND written <> term)
GROUP BY term

WITH RECURSIVE
links AS (
    SELECT a.from_nick AS one, a.to_nick AS other
    FROM mentions a JOIN mentions b ON a.from_nick = b.to_nick AND a.to_nick = b.from_nick
),
reach(nick, reached) AS (SELECT one, one FROM links UNION SELECT nick, other FROM reach JOIN links ON reached = one)
SELECT nick, (SELECT count(*) FROM links WHERE one = nick) AS partners, min(reached) AS circle, count(*) AS circle_size
FROM reach GROUP BY nick

-- The steps that the other statements build on.
WITH RECURSIVE
unlinked AS (
    -- Every distinct text with accents folded, A-Z lower-cased and link-like spans removed.
    SELECT raw, folded,
           regexp_replace(folded, '(?:https?://)?[a-z0-9.-]+[.][a-z.]{2,6}[a-z0-9_/ .-]*', ' ', 'g') AS plain
    FROM (
        SELECT raw, translate(raw, 'áàäÁÀÄéèëÉÈËíìïÍÌÏóòöÓÒÖúùÚÙÜñÑçÇABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                   'aaaaaaeeeeeeiiiiiioooooouuuuunnccabcdefghijklmnopqrstuvwxyz') AS folded
        FROM (SELECT content AS raw FROM posts
              UNION SELECT term FROM terms
              UNION SELECT search_query FROM search_log
              UNION SELECT search_query FROM report_requests))
),
cleaned AS (
    SELECT raw, folded,
           trim(regexp_replace(plain, '[^a-z0-9_]+', ' ', 'g'), ' ') AS norm,
           regexp_replace(regexp_replace(plain, '[ \t\n\v\f\r.,/:;()#?¿!¡'']+', ' ', 'g'),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS query
    FROM unlinked
),
texts AS (
    SELECT posts.*, folded, norm, list_filter(string_split(norm, ' '), lambda word: word <> '') AS words
    FROM posts LEFT JOIN cleaned ON content = raw
),
complete AS (
    SELECT * FROM texts
    WHERE content IS NOT NULL AND post_timestamp IS NOT NULL AND sentiment IS NOT NULL AND language IS NOT NULL
),
in_range AS (
    SELECT *, epoch_ms(post_timestamp)::DATE AS post_day,
           1500000000000 + 900000 * greatest(1, (post_timestamp - 1500000000000 + 900000 - 1) // 900000) AS quarter_end
    FROM complete WHERE post_timestamp BETWEEN 1500000000000 AND 1600000000000
),
eligible AS (SELECT * FROM in_range WHERE language = 'en'),
main_matches AS (SELECT * FROM eligible WHERE contains(norm, 'zunqor')),
watchlist AS (
    SELECT norm AS term, count(*) AS entries FROM terms JOIN cleaned ON terms.term = raw WHERE norm <> '' GROUP BY norm
),
held AS (
    SELECT post_id, term FROM texts JOIN watchlist ON contains(' ' || norm || ' ', ' ' || term || ' ') AND norm <> term
),
tagged AS (SELECT * FROM eligible JOIN held USING (post_id)),
timely AS (SELECT * FROM tagged WHERE abs(stored_ms - post_timestamp) <= 3600000),
term_days AS (SELECT term, post_day, count(*) AS matches, sum(sentiment) AS total FROM tagged GROUP BY ALL),
term_pairs AS (
    SELECT a.term AS term_a, b.term AS term_b, count(*) AS shared_posts, (avg(a.sentiment) + 1) / 2 AS polarity,
           any_value(a.n + b.n) - count(*) AS either_posts
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM tagged) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY term) AS n FROM tagged) b ON a.post_id = b.post_id AND a.term < b.term
    GROUP BY 1, 2
),
runs AS (SELECT DISTINCT start_timestamp, stop_timestamp FROM term_results),
searches AS (
    SELECT DISTINCT search_id, asked_at, job_tag, coalesce(query, '') AS term, norm
    FROM search_log LEFT JOIN cleaned ON search_query = raw
),
requests AS (
    SELECT *, CASE WHEN job = 'monitor' THEN 'ok'
                   WHEN window_size <= 0 THEN 'bad_window'
                   WHEN try(regexp_matches('', pattern)) IS NULL THEN 'bad_pattern'
                   ELSE 'ok' END AS status
    FROM (
        SELECT request_id, CASE WHEN exec_mode = 1 THEN 'monitor' ELSE 'report' END AS job,
               coalesce(job_id, 'unnamed') AS job_id, coalesce(query, '') AS search_query,
               coalesce(language, 'en') AS language, coalesce(start_timestamp, 1500000000000) AS start_timestamp,
               coalesce(stop_timestamp, 1600000000000) AS stop_timestamp, coalesce(window_size, 900000) AS window_size,
               coalesce(job_tag, 'untagged') AS job_tag, regexp_replace(coalesce(query, ''), '^\+', '') AS pattern
        FROM report_requests r LEFT JOIN cleaned ON r.search_query = raw)
),
runnable AS MATERIALIZED (SELECT * FROM requests WHERE job = 'report' AND status = 'ok'),
request_matches AS (
    SELECT request_id, sentiment, start_timestamp
           + window_size * greatest(1, (post_timestamp::HUGEINT - start_timestamp + window_size - 1) // window_size)
           AS window_end
    FROM runnable JOIN complete USING (language)
    WHERE post_timestamp BETWEEN start_timestamp AND stop_timestamp AND regexp_matches(norm, pattern)
),
mentions AS (
    SELECT from_nick, to_nick, count(*) AS post_count, (avg(sentiment) + 1) / 2 AS polarity
    FROM (
        SELECT translate(nick, 'áàäÁÀÄéèëÉÈËíìïÍÌÏóòöÓÒÖúùÚÙÜñÑçÇABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'aaaaaaeeeeeeiiiiiioooooouuuuunnccabcdefghijklmnopqrstuvwxyz') AS from_nick,
               unnest(list_distinct(regexp_extract_all(folded, '\B@([a-z0-9_]+)', 1))) AS to_nick, sentiment
        FROM texts)
    WHERE from_nick <> to_nick GROUP BY ALL
),
winning_updates AS (
    SELECT post_id, sentiment AS new_sentiment FROM score_updates
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scored_ms DESC, sentiment DESC NULLS LAST) = 1
),
newest_cells AS (
    -- The newest cell of each post and column, decoded to text.
    SELECT *, cell_value IS NOT NULL AND decoded IS NULL AS malformed
    FROM (
        SELECT post_id, qualifier, written_ms, cell_value,
               CASE WHEN qualifier = 'post_timestamp'
                    THEN CASE WHEN octet_length(cell_value) = 8 THEN cell_value::BIT::BIGINT::VARCHAR END
                    WHEN qualifier = 'sentiment'
                    THEN CASE WHEN octet_length(cell_value) = 4 THEN cell_value::BIT::INTEGER::VARCHAR END
                    ELSE try(decode(cell_value)) END AS decoded
        FROM post_cells
        WHERE cell_family = 'primary' AND qualifier IN ('content', 'post_timestamp', 'sentiment', 'language', 'nick')
        QUALIFY row_number() OVER (PARTITION BY post_id, qualifier ORDER BY written_ms DESC) = 1)
),
cell_posts AS (
    SELECT post_id,
           max(decoded) FILTER (qualifier = 'content') AS content,
           (max(decoded) FILTER (qualifier = 'post_timestamp'))::BIGINT AS post_timestamp,
           (max(decoded) FILTER (qualifier = 'sentiment'))::INTEGER AS sentiment,
           max(decoded) FILTER (qualifier = 'language') AS language,
           (count(*) FILTER (malformed))::INTEGER AS bad_cells, max(written_ms) AS updated_ms
    FROM newest_cells WHERE qualifier <> 'nick' GROUP BY post_id
),
judged_lines AS (
    SELECT line_id, doc,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.post_id') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(doc, '$.post_timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(doc, '$.sentiment') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR json_type(doc, '$.content') NOT IN ('NULL', 'VARCHAR')
                  OR json_type(doc, '$.language') NOT IN ('NULL', 'VARCHAR')
                  OR json_type(doc, '$.nick') NOT IN ('NULL', 'VARCHAR')
                  OR ((doc ->> 'post_id') IS NULL) <> (try_cast(doc ->> 'post_id' AS BIGINT) IS NULL)
                  OR ((doc ->> 'post_timestamp') IS NULL) <> (try_cast(doc ->> 'post_timestamp' AS BIGINT) IS NULL)
                  OR ((doc ->> 'sentiment') IS NULL) <> (try_cast(doc ->> 'sentiment' AS INTEGER) IS NULL)
                THEN 'bad_type'
                WHEN (doc ->> 'post_id') IS NULL THEN 'no_id'
                ELSE 'ok' END AS status
    FROM (SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line END AS doc FROM post_lines)
),
parsed_lines AS (
    SELECT line_id, status, (post ->> 'post_id')::BIGINT AS post_id, post ->> 'content' AS content,
           (post ->> 'post_timestamp')::BIGINT AS post_timestamp, (post ->> 'sentiment')::INTEGER AS sentiment,
           post ->> 'language' AS language, post ->> 'nick' AS nick
    FROM (SELECT *, CASE WHEN status = 'ok' THEN doc END AS post FROM judged_lines)
),
report_texts AS (
    -- Every stored text, as it is and with the brace of empty windows put back, that has the outline of a report.
    SELECT doc FROM (
        SELECT DISTINCT CASE WHEN json_valid(text) THEN text END AS doc
        FROM (SELECT unnest([result, regexp_replace(result, '"windows":\}\}$', '"windows":{}}')]) AS text FROM reports))
    WHERE json_type(doc, '$.global') = 'OBJECT' AND json_type(doc, '$.windows') = 'OBJECT'
),
report_sections AS (
    -- The numbers of each section, in the order of the eight metrics. The global section has no key.
    SELECT doc, key, CASE WHEN regexp_full_match(key, '-?[0-9]+') THEN try_cast(key AS BIGINT) END AS window_end,
           list_transform(
               json_extract(section, ['polarity', 'matches', 'pol_matches', 'neutral_matches',
                                      'pos_matches', 'pos_pol_ratio', 'neg_matches', 'neg_pol_ratio']),
               lambda number: CASE WHEN regexp_matches(number, '^-?[0-9]') THEN number::DOUBLE END) AS numbers
    FROM (SELECT doc, NULL AS key, doc -> 'global' AS section FROM report_texts
          UNION ALL
          SELECT doc, unnest(json_keys(doc, '$.windows')), unnest(json_extract(doc, '$.windows.*')) FROM report_texts)
),
readable_sections AS (
    SELECT * FROM report_sections
    WINDOW report AS (PARTITION BY doc)
    QUALIFY bool_and(list_count(numbers) = 8 AND numbers[2] % 1 = 0 AND numbers[3] % 1 = 0 AND numbers[4] % 1 = 0
                     AND numbers[5] % 1 = 0 AND numbers[7] % 1 = 0) OVER report
        AND count(DISTINCT window_end) OVER report = count(key) OVER report
)

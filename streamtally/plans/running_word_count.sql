-- Occurrences of every whitespace token over all feeds.
WITH l AS (SELECT one, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT value, 0 AS one FROM feed_lines)),
tok AS (SELECT one, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l)
SELECT word, count(*) AS cnt FROM tok GROUP BY word

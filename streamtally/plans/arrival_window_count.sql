-- Whitespace tokens per arrival window, both settings (4 s / 2 s and 20 s / 10 s).
SELECT * FROM (
WITH l AS (SELECT rel_us, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') AS rel_us, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT rel_us, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l),
k AS (SELECT CAST(floor(rel_us / (2 * 1000000)) AS BIGINT) + 1 + o AS k, word FROM tok, range(0, 4 // 2) r(o))
SELECT CAST(4 AS INTEGER) AS length_s, to_timestamp((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + k * 2 * 1000000) / 1000000.0) AS window_end, word, count(*) AS cnt FROM k GROUP BY ALL
) UNION ALL SELECT * FROM (
WITH l AS (SELECT rel_us, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') AS rel_us, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT rel_us, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l),
k AS (SELECT CAST(floor(rel_us / (10 * 1000000)) AS BIGINT) + 1 + o AS k, word FROM tok, range(0, 20 // 10) r(o))
SELECT CAST(20 AS INTEGER) AS length_s, to_timestamp((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + k * 10 * 1000000) / 1000000.0) AS window_end, word, count(*) AS cnt FROM k GROUP BY ALL
)

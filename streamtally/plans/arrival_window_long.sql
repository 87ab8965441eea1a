-- Single-space tokens that arrived in the 20 s before each 10 s tick.
WITH l AS (SELECT rel_us, value, regexp_replace(value, ' +$', '') AS body FROM (SELECT epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') AS rel_us, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT rel_us, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(body, ' ') END) AS word FROM l),
k AS (SELECT CAST(floor(rel_us / (10 * 1000000)) AS BIGINT) + 1 + o AS k, word FROM tok, range(0, 20 // 10) r(o))
SELECT  to_timestamp((epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + k * 10 * 1000000) / 1000000.0) AS window_end, word, count(*) AS cnt FROM k GROUP BY ALL

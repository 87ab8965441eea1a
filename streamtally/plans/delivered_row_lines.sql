-- Each 5-second batch's single-space counts rendered word====count.
WITH l AS (SELECT batch_id, value, regexp_replace(value, ' +$', '') AS body FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT batch_id, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(body, ' ') END) AS word FROM l)
SELECT batch_id, word || '====' || CAST(count(*) AS VARCHAR) AS line FROM tok GROUP BY batch_id, word

-- Word totals after merging each 5-second batch's whitespace counts once.
WITH l AS (SELECT batch_id, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 5000000) AS BIGINT) AS batch_id, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT batch_id, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l)
SELECT word, count(*) AS cnt, max(batch_id) AS last_batch_id FROM tok GROUP BY word

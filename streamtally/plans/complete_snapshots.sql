-- After each 60-second batch with lines, the running count of every word seen so far.
WITH l AS (SELECT batch_id, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT batch_id, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l),
c AS (SELECT batch_id, word, count(*) AS cnt FROM tok GROUP BY batch_id, word),
e AS (SELECT DISTINCT batch_id FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id, value FROM feed_lines WHERE starts_with(feed, 'sock-')))
SELECT e.batch_id, c.word, CAST(sum(c.cnt) AS BIGINT) AS cnt
FROM e JOIN c ON c.batch_id <= e.batch_id GROUP BY e.batch_id, c.word

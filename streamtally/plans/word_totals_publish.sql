-- Per 60-second batch and word in it: the word's running total, as the bytes of a topic record.
WITH l AS (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id,
    value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM feed_lines WHERE starts_with(feed, 'sock-')),
tok AS (SELECT batch_id, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l),
c AS (SELECT batch_id, word, count(*) AS cnt FROM tok GROUP BY ALL)
SELECT batch_id, encode(word) AS "key",
  encode(CAST(CAST(sum(cnt) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS VARCHAR)) AS "value" FROM c

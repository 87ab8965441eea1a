-- First ten counts of each 2-second socket batch, by count descending then word.
WITH l AS (SELECT batch_id, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 2000000) AS BIGINT) AS batch_id, value FROM feed_lines WHERE starts_with(feed, 'sock-'))),
tok AS (SELECT batch_id, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l),
c AS (SELECT batch_id, word, count(*) AS cnt FROM tok GROUP BY batch_id, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY cnt DESC, word COLLATE "C" ASC) AS INTEGER) AS rank FROM c)
SELECT batch_id, word, cnt, rank FROM r WHERE rank <= 10

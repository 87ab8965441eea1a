-- Socket lines per 2-second batch.
SELECT batch_id, count(*) AS n_rows FROM (SELECT CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 2000000) AS BIGINT) AS batch_id, value FROM feed_lines WHERE starts_with(feed, 'sock-')) GROUP BY batch_id

-- Socket lines stamped with their 2-second arrival batch, exactly as received.
SELECT line_id, feed, CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 2000000) AS BIGINT) AS batch_id, value
FROM feed_lines WHERE starts_with(feed, 'sock-')

-- The first ten stored records of each 2-second batch, by shard, seq and event id.
WITH b AS (SELECT *, CAST(floor((epoch_us(stored_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 2000000) AS BIGINT) AS batch_id FROM shard_records),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY shard, seq, event_id) AS rn FROM b)
SELECT batch_id, event_id, shard, seq, value FROM r WHERE rn <= 10

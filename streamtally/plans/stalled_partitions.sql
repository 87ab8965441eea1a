-- Runs of at least 60 archive batches without a record of a partition.
WITH a AS (SELECT DISTINCT topic, partition, batch_id FROM topic_records
  UNION SELECT DISTINCT topic, partition, -1 FROM topic_records),
g AS (SELECT *, lead(batch_id) OVER (PARTITION BY topic, partition ORDER BY batch_id) AS following FROM a)
SELECT topic, partition, batch_id + 1 AS silent_from,
  make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + (batch_id + 61) * 5000000) AS alert_at, following AS resumed_batch_id
FROM g WHERE coalesce(following, 2160) - batch_id > 60

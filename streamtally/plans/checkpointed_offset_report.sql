-- Text-feed offset ranges per batch and partition with the batch's partition count.
WITH h AS (SELECT topic, "partition", batch_id, max("offset") + 1 AS high FROM (SELECT * FROM topic_records WHERE topic = 'text-feed') GROUP BY ALL),
cells AS (SELECT s.topic, s."partition", s.start, g.batch_id, h.high FROM (SELECT topic, "partition", min("offset") AS start FROM topic_records WHERE topic = 'text-feed' GROUP BY ALL) s CROSS JOIN range(0, 2160) g(batch_id)
          LEFT JOIN h ON h.topic = s.topic AND h."partition" = s."partition" AND h.batch_id = g.batch_id),
u AS (SELECT *, greatest(start, coalesce(max(high) OVER (PARTITION BY topic, "partition" ORDER BY batch_id), start)) AS until_offset FROM cells),
r AS (SELECT CAST(batch_id AS BIGINT) AS batch_id, topic, "partition",
        coalesce(lag(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_id), start) AS from_offset, until_offset FROM u)
SELECT batch_id, topic, "partition", from_offset, until_offset, CAST(count(*) OVER (PARTITION BY batch_id) AS INTEGER) AS n_partitions FROM r

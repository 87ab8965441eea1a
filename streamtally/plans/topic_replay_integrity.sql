-- Archived records whose copies differ, or whose batch is below the batch of a smaller offset.
WITH k AS (SELECT topic, "partition", "offset", count(DISTINCT (key, value, "timestamp", timestampType, batch_id)) AS versions,
                  max(batch_id) AS batch_id FROM topic_records GROUP BY ALL),
r AS (SELECT *, max(batch_id) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM k)
SELECT topic, "partition", "offset", 'copies_differ' AS issue FROM k WHERE versions > 1
UNION ALL
SELECT topic, "partition", "offset", 'batch_regression' AS issue FROM r WHERE batch_id < before

-- Each group's position after every archive batch against the log end after that batch.
WITH b AS (SELECT topic, "partition", min("offset") AS start FROM topic_records GROUP BY ALL),
h AS (SELECT topic, "partition", batch_id, max("offset") + 1 AS high FROM topic_records GROUP BY ALL),
g AS (SELECT b.topic, b."partition", b.start, t.batch_id, h.high FROM b CROSS JOIN range(0, 2160) t(batch_id)
      LEFT JOIN h ON h.topic = b.topic AND h."partition" = b."partition" AND h.batch_id = t.batch_id),
ends AS (SELECT topic, "partition", CAST(batch_id AS BIGINT) AS batch_id,
         greatest(start, coalesce(max(high) OVER (PARTITION BY topic, "partition" ORDER BY batch_id), start)) AS log_end FROM g),
c AS (SELECT * FROM offset_commits WHERE (topic, "partition") IN (SELECT topic, "partition" FROM b)),
pos AS (SELECT e.batch_id, c.group_id, e.topic, e."partition",
          arg_max(c.next_offset, (c.committed_at, c.next_offset, c.commit_id)) AS next_offset
        FROM ends e JOIN c ON c.topic = e.topic AND c."partition" = e."partition"
          AND c.committed_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' + INTERVAL (5 * (e.batch_id + 1)) SECOND
        GROUP BY ALL),
pairs AS (SELECT DISTINCT group_id, topic, "partition" FROM c)
SELECT e.batch_id, p.group_id, e.topic, e."partition", pos.next_offset, e.log_end, e.log_end - pos.next_offset AS lag
FROM ends e JOIN pairs p USING (topic, "partition")
LEFT JOIN pos ON pos.batch_id = e.batch_id AND pos.group_id = p.group_id AND pos.topic = e.topic AND pos."partition" = e."partition"

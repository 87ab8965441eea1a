-- Text-feed offset ranges per batch when reading from supplied start offsets.
WITH s AS (SELECT b.topic, b."partition", greatest(b.start, coalesce(p.next_offset, b.start)) AS start FROM (SELECT topic, "partition", min("offset") AS start FROM topic_records WHERE topic = 'text-feed' GROUP BY ALL) b LEFT JOIN (
  SELECT topic, "partition", arg_max(next_offset, (committed_at, next_offset, commit_id)) AS next_offset FROM offset_commits
  WHERE group_id = 'grp-supplied' GROUP BY ALL) p ON p.topic = b.topic AND p."partition" = b."partition"),
h AS (SELECT topic, "partition", batch_id, max("offset") + 1 AS high FROM (SELECT t.* FROM topic_records t JOIN s ON s.topic = t.topic AND s."partition" = t."partition" WHERE t."offset" >= s.start) GROUP BY ALL),
cells AS (SELECT s.topic, s."partition", s.start, g.batch_id, h.high FROM (SELECT * FROM s) s CROSS JOIN range(0, 2160) g(batch_id)
          LEFT JOIN h ON h.topic = s.topic AND h."partition" = s."partition" AND h.batch_id = g.batch_id),
u AS (SELECT *, greatest(start, coalesce(max(high) OVER (PARTITION BY topic, "partition" ORDER BY batch_id), start)) AS until_offset FROM cells),
r AS (SELECT CAST(batch_id AS BIGINT) AS batch_id, topic, "partition",
        coalesce(lag(until_offset) OVER (PARTITION BY topic, "partition" ORDER BY batch_id), start) AS from_offset, until_offset FROM u)
SELECT batch_id, topic, "partition", from_offset, until_offset FROM r

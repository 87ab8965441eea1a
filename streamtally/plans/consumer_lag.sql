-- Lag of each group position behind the end of its archived partition.
WITH p AS (SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset, commit_id)) AS next_offset FROM offset_commits GROUP BY ALL),
b AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM topic_records GROUP BY ALL)
SELECT group_id, topic, "partition", next_offset, log_end, log_end - next_offset AS lag,
       CASE WHEN next_offset < log_start THEN 'behind_start' WHEN next_offset > log_end THEN 'beyond_end' ELSE 'ok' END AS status
FROM p JOIN b USING (topic, "partition")

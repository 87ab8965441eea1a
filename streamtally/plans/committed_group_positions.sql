-- Word-count group positions on the text feed after reading the whole span.
WITH b AS (SELECT topic, "partition", min("offset") AS start FROM topic_records WHERE topic = 'text-feed' GROUP BY ALL),
c AS (SELECT topic, "partition", arg_max(next_offset, (committed_at, next_offset, commit_id)) AS next_offset FROM offset_commits
      WHERE group_id = 'grp-wordcount' AND committed_at < TIMESTAMPTZ '2026-03-02 00:00:00+00' GROUP BY ALL),
s AS (SELECT b.topic, b."partition", coalesce(c.next_offset, b.start) AS start FROM b LEFT JOIN c USING (topic, "partition")),
h AS (SELECT t.topic, t."partition", max(t."offset") + 1 AS high FROM topic_records t JOIN s USING (topic, "partition") WHERE t."offset" >= s.start GROUP BY ALL)
SELECT 'grp-wordcount' AS group_id, s.topic, s."partition", greatest(s.start, coalesce(h.high, s.start)) AS next_offset FROM s LEFT JOIN h USING (topic, "partition")

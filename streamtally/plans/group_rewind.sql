-- Positions of the word-count group at 01:30 UTC, and the records that it will read from there.
WITH r AS (SELECT topic, partition, "offset", bool_or(timestampType <> -1 AND "timestamp" >= TIMESTAMPTZ '2026-03-02 01:30:00+00') AS late
  FROM topic_records WHERE topic = 'text-feed' GROUP BY ALL),
p AS (SELECT topic, partition, coalesce(min("offset") FILTER (late), max("offset") + 1) AS next_offset FROM r GROUP BY ALL)
SELECT 'grp-wordcount' AS group_id, topic, partition, next_offset, count(*) FILTER ("offset" >= next_offset) AS n_records
FROM r JOIN p USING (topic, partition) GROUP BY ALL

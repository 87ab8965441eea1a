-- Runs of absent offsets inside each partition.
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT topic, "partition", "offset" + 1 AS gap_from, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS gap_until FROM d)
SELECT topic, "partition", gap_from, gap_until, gap_until - gap_from AS n_missing FROM n WHERE gap_until > gap_from

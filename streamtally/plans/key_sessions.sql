-- Sessions of each topic key: a pause of more than 5 minutes starts a new one.
WITH r AS (SELECT topic, partition, "offset", any_value("key") AS k, any_value(epoch_us("timestamp")) AS us
  FROM topic_records WHERE "key" IS NOT NULL AND timestampType <> -1 GROUP BY ALL),
f AS (SELECT *, coalesce(us - lag(us) OVER w > 300000000, true) AS fresh FROM r WINDOW w AS (PARTITION BY topic, k ORDER BY us, partition, "offset")),
s AS (SELECT *, sum(CAST(fresh AS BIGINT)) OVER (PARTITION BY topic, k ORDER BY us, partition, "offset" ROWS UNBOUNDED PRECEDING) AS n FROM f)
SELECT topic, k AS "key", make_timestamptz(min(us)) AS session_start, make_timestamptz(max(us)) AS session_end, count(*) AS n_records
FROM s GROUP BY topic, k, n

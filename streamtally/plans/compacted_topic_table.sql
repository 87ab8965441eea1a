-- The record with the greatest offset of every key in each partition, unless it is a deletion marker.
WITH r AS (SELECT partition, "key", "value", "offset", "timestamp",
    row_number() OVER (PARTITION BY partition, "key" ORDER BY "offset" DESC) AS n
  FROM topic_records WHERE topic = 'profile-compact' AND "key" IS NOT NULL)
SELECT partition, "key", "value", "offset", "timestamp" FROM r WHERE n = 1 AND "value" IS NOT NULL

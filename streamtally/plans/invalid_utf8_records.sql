-- Records whose key or value bytes are not well-formed UTF-8.
WITH d AS (SELECT topic, "partition", "offset", value,
  key IS NOT NULL AND try(decode(key)) IS NULL AS bad_key, value IS NOT NULL AND try(decode(value)) IS NULL AS bad_value FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records))
SELECT topic, "partition", "offset", bad_key, bad_value, value FROM d WHERE bad_key OR bad_value

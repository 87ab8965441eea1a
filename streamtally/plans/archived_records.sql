-- The archive with one row per record.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, batch_id FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)

-- One row per record of the subscribed topics.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records) WHERE topic IN ('text-feed', 'word-times')

-- Partitions of every archive batch of an all-topics subscription.
SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST((SELECT count(*) FROM (SELECT DISTINCT topic, "partition" FROM topic_records)) AS INTEGER) AS n_partitions FROM range(0, 2160) g(batch_id)

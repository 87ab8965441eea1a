-- Where each consumer group restarts on each partition.
SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset, commit_id)) AS next_offset,
       arg_max(committed_at, (committed_at, next_offset, commit_id)) AS committed_at FROM offset_commits GROUP BY ALL

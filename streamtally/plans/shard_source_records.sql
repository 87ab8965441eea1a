-- Every record stored by the sharded source, repeated rows included.
SELECT shard, seq, event_id, value FROM shard_records

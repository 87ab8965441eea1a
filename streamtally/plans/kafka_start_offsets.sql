-- Text-feed records at or after each partition's supplied start offset.
SELECT r.topic, r."partition", r."offset" FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records) r JOIN (SELECT b.topic, b."partition", greatest(b.start, coalesce(p.next_offset, b.start)) AS start FROM (SELECT topic, "partition", min("offset") AS start FROM topic_records WHERE topic = 'text-feed' GROUP BY ALL) b LEFT JOIN (
  SELECT topic, "partition", arg_max(next_offset, (committed_at, next_offset, commit_id)) AS next_offset FROM offset_commits
  WHERE group_id = 'grp-supplied' GROUP BY ALL) p ON p.topic = b.topic AND p."partition" = b."partition") s ON s.topic = r.topic AND s."partition" = r."partition" WHERE r."offset" >= s.start

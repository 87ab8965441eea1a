-- Landed files against ingested lines: line counts and missing line positions.
WITH l AS (SELECT file_id, count(*) AS n_lines, coalesce(max(line_no) + 1 - count(DISTINCT line_no), 0) AS n_missing
  FROM feed_lines WHERE file_id IS NOT NULL GROUP BY file_id)
SELECT coalesce(f.file_id, l.file_id) AS file_id, dir, file_name, f.file_id IS NOT NULL AS landed,
  coalesce(n_lines, 0) AS n_lines, coalesce(n_missing, 0) AS n_missing
FROM landed_files f FULL JOIN l ON f.file_id = l.file_id

-- Single-space tokens of every line with their 0-based position.
WITH l AS (
  SELECT line_id, value, regexp_replace(value, ' +$', '') AS body FROM feed_lines
), a AS (
  SELECT line_id, CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE string_split(body, ' ') END AS t FROM l
)
SELECT line_id, CAST(unnest(range(0, len(t))) AS INTEGER) AS pos, unnest(t) AS word FROM a

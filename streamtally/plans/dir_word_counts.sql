-- Whitespace counts per 2-second batch of newly landed word-count files.
WITH l AS (SELECT batch_id, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM (SELECT batch_id, value FROM (SELECT f.file_id, f.dir, f.file_name, l.line_no, l.value, CAST(floor((epoch_us(f.modified_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 2000000) AS BIGINT) AS batch_id FROM landed_files f JOIN feed_lines l ON l.file_id = f.file_id WHERE f.modified_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND NOT starts_with(f.file_name, '.') AND NOT starts_with(f.file_name, '_')) WHERE dir = '/landing/wordcount/')),
tok AS (SELECT batch_id, unnest(CASE WHEN body = '' AND value <> '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '[ \t\n\x0B\f\r]+') END) AS word FROM l)
SELECT batch_id, word, count(*) AS cnt FROM tok GROUP BY batch_id, word

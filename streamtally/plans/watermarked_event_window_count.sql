-- Event window counts with a 10-minute watermark that drops rows older than it.
WITH p AS (SELECT *, CASE WHEN body = '' AND value <> '' THEN 0 ELSE len(string_split(body, ',')) END AS n_fields,
    string_split(body, ',')[1] AS word, string_split(body, ',')[2] AS time_text
  FROM (SELECT *, regexp_replace(value, ',+$', '') AS body FROM timed_lines)), e AS (SELECT line_id, value, arrival_ts, CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id, n_fields, word, CASE WHEN n_fields >= 2 AND regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(time_text || '+0800', '%Y-%m-%d %H:%M:%S%z') END AS ts FROM p),
b AS (SELECT DISTINCT batch_id FROM e WHERE ts IS NOT NULL),
m AS (SELECT b.batch_id, (SELECT max(ts) FROM e WHERE e.ts IS NOT NULL AND e.batch_id < b.batch_id) - INTERVAL 10 MINUTE AS wm FROM b),
k AS (SELECT e.* , m.wm FROM e JOIN m USING (batch_id) WHERE e.ts IS NOT NULL AND (m.wm IS NULL OR e.ts >= m.wm)),
w AS (SELECT word, wm, CAST(floor(epoch(ts) / 300) AS BIGINT) - o AS s FROM k, range(0, 2) r(o))
SELECT to_timestamp(s * 300) AS window_start, to_timestamp(s * 300 + 600) AS window_end, word, count(*) AS cnt
FROM w WHERE wm IS NULL OR to_timestamp(s * 300 + 600) > wm GROUP BY s, word

-- The ten words that rose most in each 5-minute event window over the window before.
WITH p AS (SELECT *, CASE WHEN body = '' AND value <> '' THEN 0 ELSE len(string_split(body, ',')) END AS n_fields,
    string_split(body, ',')[1] AS word, string_split(body, ',')[2] AS time_text
  FROM (SELECT *, regexp_replace(value, ',+$', '') AS body FROM timed_lines)), e AS (SELECT line_id, value, arrival_ts, CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id, n_fields, word, CASE WHEN n_fields >= 2 AND regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(time_text || '+0800', '%Y-%m-%d %H:%M:%S%z') END AS ts FROM p),
c AS (SELECT CAST(floor(epoch(ts) / 300) AS BIGINT) AS slot, word, count(*) AS cnt FROM e WHERE ts IS NOT NULL GROUP BY ALL),
d AS (SELECT c.slot, c.word, c.cnt, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS rise
  FROM c LEFT JOIN c p ON p.word = c.word AND p.slot = c.slot - 1)
SELECT to_timestamp(slot * 300) AS window_start, CAST(row_number() OVER (PARTITION BY slot ORDER BY rise DESC, word) AS INTEGER) AS rank,
  word, cnt, prev_cnt, rise FROM d WHERE rise > 0
QUALIFY row_number() OVER (PARTITION BY slot ORDER BY rise DESC, word) <= 10

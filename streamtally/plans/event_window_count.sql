-- Word counts per 10-minute event window sliding by 5 minutes.
WITH p AS (SELECT *, CASE WHEN body = '' AND value <> '' THEN 0 ELSE len(string_split(body, ',')) END AS n_fields,
    string_split(body, ',')[1] AS word, string_split(body, ',')[2] AS time_text
  FROM (SELECT *, regexp_replace(value, ',+$', '') AS body FROM timed_lines)), e AS (SELECT line_id, value, arrival_ts, CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id, n_fields, word, CASE WHEN n_fields >= 2 AND regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(time_text || '+0800', '%Y-%m-%d %H:%M:%S%z') END AS ts FROM p), w AS (SELECT batch_id, word, ts, CAST(floor(epoch(ts) / 300) AS BIGINT) - o AS s FROM e, range(0, 2) r(o) WHERE ts IS NOT NULL)
SELECT to_timestamp(s * 300) AS window_start, to_timestamp(s * 300 + 600) AS window_end, word, count(*) AS cnt FROM w GROUP BY ALL

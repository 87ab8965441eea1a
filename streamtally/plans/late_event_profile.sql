-- Lateness of well-formed event lines per feed, in buckets, with each bucket's share of the feed.
WITH p AS (SELECT *, CASE WHEN body = '' AND value <> '' THEN 0 ELSE len(string_split(body, ',')) END AS n_fields,
                  string_split(body, ',')[2] AS time_text
           FROM (SELECT *, regexp_replace(value, ',+$', '') AS body FROM timed_lines)),
e AS (SELECT feed, arrival_ts, CASE WHEN n_fields >= 2 AND regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(time_text || '+0800', '%Y-%m-%d %H:%M:%S%z') END AS ts FROM p),
b AS (SELECT feed, CASE WHEN d < 0 THEN 'ahead' WHEN d < 10000000 THEN '0-10s' WHEN d < 60000000 THEN '10s-1m'
             WHEN d < 600000000 THEN '1m-10m' WHEN d < 3600000000 THEN '10m-1h' WHEN d < 86400000000 THEN '1h-1d' ELSE '1d+' END AS bucket
      FROM (SELECT feed, epoch_us(arrival_ts) - epoch_us(ts) AS d FROM e WHERE ts IS NOT NULL)),
c AS (SELECT feed, bucket, count(*) AS n_lines FROM b GROUP BY ALL)
SELECT feed, bucket, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY feed) AS share FROM c

-- Lines and whitespace tokens of each feed in every 60-second arrival batch, with the feed's share of lines.
WITH l AS (SELECT feed, value, CAST(floor((epoch_us(arrival_ts) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT) AS batch_id,
                  regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS body FROM feed_lines),
t AS (SELECT batch_id, feed, CASE WHEN body = '' AND value <> '' THEN 0 ELSE len(regexp_split_to_array(body, '[ \t\n\x0B\f\r]+')) END AS n FROM l),
f AS (SELECT batch_id, feed, count(*) AS n_lines, CAST(sum(n) AS BIGINT) AS n_tokens FROM t GROUP BY ALL)
SELECT batch_id, feed, n_lines, n_tokens, n_lines / sum(n_lines) OVER (PARTITION BY batch_id) AS line_share FROM f

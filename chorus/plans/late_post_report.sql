-- uses: latest_posts
, lags AS (
  SELECT date_trunc('hour', created_at) AS hour, epoch_us(ingested_at) - epoch_us(created_at) AS lag
  FROM latest_posts
)
SELECT hour, count(*) AS n_posts,
       count(*) FILTER (WHERE lag > 5000000) AS later_than_5s,
       count(*) FILTER (WHERE lag > 60000000) AS later_than_1min,
       count(*) FILTER (WHERE lag > 3600000000) AS later_than_1h,
       max(lag) / 1e6 AS max_lag_seconds
FROM lags GROUP BY hour

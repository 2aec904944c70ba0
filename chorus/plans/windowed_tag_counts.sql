-- uses: latest_posts
, tags AS (
  SELECT epoch_us(created_at) AS us,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM latest_posts
), windows AS (
  SELECT (us // 5000000) * 5000000 - o * 5000000 AS start_us, tag
  FROM tags, range(0, 6) r(o)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
       tag, count(*) AS n
FROM windows GROUP BY start_us, tag

-- uses: latest_posts
, tags AS (
  SELECT epoch_us(created_at) AS us,
         unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
  FROM latest_posts
), counts AS (
  SELECT (us // 5000000) * 5000000 - o * 5000000 AS start_us, tag, count(*) AS n
  FROM tags, range(0, 6) r(o) GROUP BY 1, 2
), ranked AS (
  SELECT start_us, tag, n,
         row_number() OVER (PARTITION BY start_us ORDER BY n DESC, tag ASC) AS rank
  FROM counts
)
SELECT make_timestamp(start_us) AS window_start,
       string_agg('(' || n || ',' || tag || ')', chr(10) ORDER BY rank) AS message
FROM ranked WHERE rank <= 5 GROUP BY start_us

-- uses: latest_posts
, genres AS (
  SELECT DISTINCT trim(g) AS genre
  FROM (SELECT unnest(string_split(lower(coalesce(genres, '')), '|')) AS g FROM track_catalog)
  WHERE length(trim(g)) > 0
), entities AS (
  SELECT post_id, unnest(hashtags) AS tag FROM latest_posts
)
SELECT post_id, tag FROM entities e
WHERE EXISTS (SELECT 1 FROM genres g WHERE contains(lower(e.tag), g.genre))

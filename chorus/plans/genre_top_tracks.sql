-- uses: valid_ratings
, means AS (
  SELECT item_id, avg(rating) AS mean_rating, count(*) AS n_ratings FROM valid_ratings GROUP BY item_id
), genres AS (
  SELECT DISTINCT item_id, title, trim(g) AS genre
  FROM (SELECT item_id, title, unnest(string_split(lower(coalesce(genres, '')), '|')) AS g FROM track_catalog)
  WHERE length(trim(g)) > 0
), ranked AS (
  SELECT g.genre, g.item_id, g.title, m.mean_rating, m.n_ratings,
         row_number() OVER (PARTITION BY g.genre ORDER BY m.mean_rating DESC, m.n_ratings DESC, g.item_id) AS rank
  FROM genres g JOIN means m USING (item_id)
)
SELECT genre, CAST(rank AS INTEGER) AS rank, item_id, title, mean_rating, n_ratings FROM ranked WHERE rank <= 5

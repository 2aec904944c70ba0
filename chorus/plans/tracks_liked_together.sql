-- uses: valid_ratings
, opinions AS (
  SELECT user_id, item_id, first(rating ORDER BY ts_epoch DESC, rating DESC) AS rating
  FROM valid_ratings GROUP BY 1, 2
), liked AS (
  SELECT user_id, item_id FROM opinions WHERE rating >= 4
), fans AS (
  SELECT a.item_id, b.item_id AS other_id, count(*) AS fans
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY fans DESC, other_id) AS INTEGER) AS rank FROM fans
)
SELECT r.item_id, r.rank, r.other_id, c.title AS other_title, r.fans
FROM ranked r LEFT JOIN track_catalog c ON c.item_id = r.other_id WHERE r.rank <= 5

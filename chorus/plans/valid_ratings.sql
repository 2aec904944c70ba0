-- Valid ratings: ids and rating present, 0 < rating <= 5, known item, exact repeats once.
valid_ratings AS (
  SELECT DISTINCT r.user_id, r.item_id, r.rating, r.ts_epoch, r.source
  FROM track_ratings r
  WHERE r.user_id IS NOT NULL AND r.item_id IS NOT NULL AND r.rating IS NOT NULL
    AND r.rating > 0 AND r.rating <= 5
    AND r.item_id IN (SELECT item_id FROM track_catalog)
),
split_ratings AS (
  SELECT *, CASE WHEN source = 'personal' THEN 'train'
                 WHEN ts_epoch % 10 < 6 THEN 'train'
                 WHEN ts_epoch % 10 < 8 THEN 'validation' ELSE 'test' END AS split
  FROM valid_ratings
)

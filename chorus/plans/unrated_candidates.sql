-- uses: valid_ratings
SELECT CAST(0 AS BIGINT) AS user_id, c.item_id
FROM (SELECT DISTINCT item_id FROM track_catalog) c
WHERE c.item_id NOT IN (SELECT item_id FROM valid_ratings WHERE user_id = 0)

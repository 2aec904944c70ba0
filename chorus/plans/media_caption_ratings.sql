-- uses: lexicon, media_items
, cleaned AS (
  SELECT media_id, lower(regexp_replace(user_name, '[^a-zA-Z]', '', 'g')) AS nm,
         CASE tag WHEN 'music' THEN 1 WHEN 'movie' THEN 2 WHEN 'food' THEN 3
                  WHEN 'politics' THEN 4 WHEN 'sport' THEN 5 END AS item_id,
         caption
  FROM manifest
), words AS (
  SELECT media_id, unnest(regexp_extract_all(lower(regexp_replace(caption, '[^a-zA-Z]', ' ', 'g')), '[a-z]+')) AS word
  FROM cleaned
), scores AS (
  SELECT media_id, sum(coalesce(l.score, 0)) AS s FROM words LEFT JOIN lexicon l USING (word) GROUP BY 1
)
SELECT c.media_id, CAST(ascii(c.nm) - 96 AS INTEGER) AS user_bucket, CAST(c.item_id AS INTEGER) AS item_id,
       least(greatest(coalesce(s.s, 0), -2), 2) + 2 + 1.0 AS rating
FROM cleaned c LEFT JOIN scores s USING (media_id)
WHERE c.caption IS NOT NULL AND regexp_matches(c.nm, '^[a-z]') AND c.item_id IS NOT NULL

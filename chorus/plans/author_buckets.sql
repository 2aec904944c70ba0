-- uses: latest_posts
, cleaned AS (
  SELECT post_id, user_id, lower(regexp_replace(user_name, '[^a-zA-Z_ ]', '', 'g')) AS c
  FROM latest_posts
)
SELECT post_id, user_id,
       CASE WHEN regexp_matches(c, '^[a-z]') THEN CAST(ascii(c) - 96 AS INTEGER) END AS bucket
FROM cleaned

-- Valid media items of usable responses, first occurrence of each media id, numbered within tag.
media_raw AS (
  SELECT r.response_id, r.fetched_at, r.query_tag AS tag,
         unnest(CAST(json_extract(r.body, '$.data') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(r.body, '$.data') AS JSON[]), 1) AS pos
  FROM media_responses r
  WHERE r.http_status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
    AND json_type(json_extract(r.body, '$.data')) = 'ARRAY'
),
media_fields AS (
  SELECT response_id, fetched_at, tag, pos,
         json_extract_string(item, '$.id') AS media_id,
         json_extract_string(item, '$.user.username') AS user_name,
         json_extract_string(item, '$.caption.text') AS caption,
         json_extract_string(item, '$.images.standard_resolution.url') AS link
  FROM media_raw
),
media_valid AS (
  SELECT * FROM media_fields
  WHERE regexp_matches(link, '^(?i:https?|ftp)://([^/?#@]*@)?[^/?#:@]+')
  QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY fetched_at, response_id, pos) = 1
),
manifest AS (
  SELECT media_id, user_name, caption, tag,
         CAST(row_number() OVER (PARTITION BY tag ORDER BY fetched_at, response_id, pos) AS INTEGER) AS position,
         link
  FROM media_valid
)

-- uses: latest_posts
SELECT post_id, text FROM latest_posts
WHERE list_has_any(regexp_extract_all(lower(text), '[\pL\pN]+'), ['music', 'vote'])

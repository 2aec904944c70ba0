-- uses: latest_posts
SELECT post_id,
       lower(regexp_replace(text, '[^a-zA-Z_ ]', '', 'g')) AS clean_text,
       lower(regexp_replace(user_name, '[^a-zA-Z]', '', 'g')) AS clean_name
FROM latest_posts

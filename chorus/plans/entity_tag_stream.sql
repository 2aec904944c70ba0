-- uses: latest_posts
SELECT post_id, tag, 1 AS n
FROM (SELECT post_id, unnest(hashtags) AS tag FROM latest_posts WHERE lang = 'en')

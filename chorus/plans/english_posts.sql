-- uses: latest_posts
SELECT post_id, text FROM latest_posts WHERE lang = 'en'

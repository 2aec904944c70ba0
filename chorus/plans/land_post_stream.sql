-- uses: latest_posts
SELECT post_id, created_at, ingested_at, user_id, user_name, text, lang, retweet_count, hashtags
FROM latest_posts

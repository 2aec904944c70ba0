-- uses: latest_posts
SELECT post_id, retweet_count FROM latest_posts WHERE retweet_count > 0

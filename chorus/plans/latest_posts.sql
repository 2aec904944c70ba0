-- The latest-ingested delivery of every post; remaining ties go to the largest text, language and author.
latest_posts AS (
  SELECT * FROM feed_posts
  QUALIFY row_number() OVER (PARTITION BY post_id
                             ORDER BY ingested_at DESC, retweet_count DESC NULLS LAST,
                                      text DESC NULLS LAST, lang DESC NULLS LAST, user_id DESC NULLS LAST,
                                      created_at DESC NULLS LAST, user_name DESC NULLS LAST,
                                      hashtags DESC NULLS LAST) = 1
)

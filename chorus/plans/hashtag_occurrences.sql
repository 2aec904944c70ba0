-- uses: latest_posts
SELECT post_id, created_at, tag
FROM (SELECT post_id, created_at,
             unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
      FROM latest_posts)

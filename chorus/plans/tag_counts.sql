-- uses: latest_posts
SELECT tag, count(*) AS n
FROM (SELECT unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
      FROM latest_posts)
GROUP BY tag

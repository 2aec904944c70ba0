-- uses: latest_posts, lexicon
, en AS (SELECT post_id, text FROM latest_posts WHERE lang = 'en'),
lists AS (
  SELECT post_id, list_filter(list_transform(string_split_regex(text, '[.!?\r\n]'), lambda s: trim(s)),
                              lambda s: length(s) > 0) AS ss FROM en
), pieces AS (
  SELECT post_id, unnest(ss) AS sentence, generate_subscripts(ss, 1) AS position FROM lists
), words AS (
  SELECT post_id, position, unnest(regexp_extract_all(lower(sentence), '[a-z]+')) AS word FROM pieces
), scores AS (
  SELECT post_id, position, sum(coalesce(l.score, 0)) AS score FROM words LEFT JOIN lexicon l USING (word)
  GROUP BY 1, 2
), sent AS (
  SELECT p.post_id, p.position, length(p.sentence) AS len,
         least(greatest(coalesce(s.score, 0), -2), 2) + 2 AS cls
  FROM pieces p LEFT JOIN scores s USING (post_id, position)
), doc AS (
  SELECT post_id, first(cls ORDER BY len DESC, position) AS sentiment FROM sent GROUP BY 1
), tags AS (
  SELECT DISTINCT e.post_id, t.tag
  FROM en e, unnest(list_filter(string_split(e.text, ' '), lambda x: starts_with(x, '#'))) AS t(tag)
)
SELECT t.tag, count(*) AS n_posts, avg(d.sentiment) AS mean_sentiment
FROM tags t JOIN doc d USING (post_id) GROUP BY t.tag

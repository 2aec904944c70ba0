-- uses: latest_posts, corpus_model, lexicon
, en AS (SELECT post_id, text FROM latest_posts WHERE lang = 'en' AND length(trim(text)) > 0),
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
  SELECT post_id, CAST(first(cls ORDER BY len DESC, position) AS INTEGER) AS sentiment FROM sent GROUP BY 1
), doc_tf AS (
  SELECT post_id, term, count(*) AS tf
  FROM (SELECT post_id,
               unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'),
                      lambda w: length(w) >= 3 AND NOT list_contains(stops, w))) AS term
        FROM en, stop_words)
  GROUP BY 1, 2
), sums AS (
  SELECT t.post_id, l.label, sum(t.tf * i.idf * l.loglik) AS s
  FROM doc_tf t JOIN corpus_idf i USING (term) JOIN loglik l USING (term) GROUP BY 1, 2
), topic_scores AS (
  SELECT d.post_id, p.label, p.prior + coalesce(s.s, 0) AS score
  FROM en d CROSS JOIN priors p LEFT JOIN sums s ON s.post_id = d.post_id AND s.label = p.label
), best AS (
  SELECT post_id, first(label ORDER BY score DESC, label) AS category FROM topic_scores GROUP BY post_id
), moods AS (
  SELECT p.post_id, time_bucket(INTERVAL 5 SECONDS, p.created_at) - INTERVAL 5 SECONDS * s.k AS window_start,
         b.category AS topic, d.sentiment
  FROM latest_posts p JOIN doc d USING (post_id) JOIN best b USING (post_id), range(0, 6) s(k)
)
SELECT window_start, window_start + INTERVAL 30 SECONDS AS window_end, topic, count(*) AS n_posts,
       avg(sentiment) AS sentiment
FROM moods GROUP BY 1, 2, 3

-- uses: latest_posts, corpus_model
, doc_tf AS (
  SELECT post_id, term, count(*) AS tf
  FROM (SELECT post_id,
               unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'),
                      lambda w: length(w) >= 3 AND NOT list_contains(stops, w))) AS term
        FROM latest_posts, stop_words)
  GROUP BY 1, 2
), sums AS (
  SELECT t.post_id, l.label, sum(t.tf * i.idf * l.loglik) AS s
  FROM doc_tf t JOIN corpus_idf i USING (term) JOIN loglik l USING (term) GROUP BY 1, 2
), scores AS (
  SELECT d.post_id, d.user_id, p.label, p.prior + coalesce(s.s, 0) AS score
  FROM latest_posts d CROSS JOIN priors p LEFT JOIN sums s ON s.post_id = d.post_id AND s.label = p.label
  WHERE d.lang = 'en'
), topics AS (
  SELECT post_id, user_id, first(label ORDER BY score DESC, label) AS topic FROM scores GROUP BY 1, 2
)
SELECT user_id, topic, count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM topics GROUP BY user_id, topic

-- Topic-model scores of the categorized posts whose category is a corpus label.
cat_posts AS (
  SELECT post_id, category, text FROM categorized_posts
  WHERE category IN (SELECT label FROM priors)
  QUALIFY row_number() OVER (PARTITION BY post_id) = 1
),
cat_tf AS (
  SELECT post_id, term, count(*) AS tf
  FROM (SELECT post_id,
               unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'),
                      lambda w: length(w) >= 3 AND NOT list_contains(stops, w))) AS term
        FROM cat_posts, stop_words)
  GROUP BY 1, 2
),
cat_sums AS (
  SELECT t.post_id, l.label, CAST(sum(CAST(t.tf * i.idf * l.loglik AS DECIMAL(28, 18))) AS DOUBLE) AS s
  FROM cat_tf t JOIN corpus_idf i USING (term) JOIN loglik l USING (term) GROUP BY 1, 2
),
cat_scores AS (
  SELECT d.post_id, p.label, p.prior + coalesce(s.s, 0) AS score
  FROM cat_posts d CROSS JOIN priors p LEFT JOIN cat_sums s ON s.post_id = d.post_id AND s.label = p.label
),
cat_pred AS (
  SELECT post_id, first(label ORDER BY score DESC, label) AS prediction FROM cat_scores GROUP BY 1
),
cat_cells AS (
  SELECT a.label, b.label AS prediction, count(c.post_id) AS n
  FROM priors a CROSS JOIN priors b
  LEFT JOIN (SELECT p.post_id, p.category, q.prediction FROM cat_posts p JOIN cat_pred q USING (post_id)) c
         ON c.category = a.label AND c.prediction = b.label
  GROUP BY 1, 2
)

-- uses: latest_posts, corpus_model
, en AS (SELECT post_id, user_id, text FROM latest_posts WHERE lang = 'en'),
doc_tf AS (
  SELECT post_id, term, count(*) AS tf
  FROM (SELECT post_id,
               unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'),
                      lambda w: length(w) >= 3 AND NOT list_contains(stops, w))) AS term
        FROM en, stop_words)
  GROUP BY 1, 2
), sums AS (
  SELECT t.post_id, l.label, sum(t.tf * i.idf * l.loglik) AS s
  FROM doc_tf t JOIN corpus_idf i USING (term) JOIN loglik l USING (term) GROUP BY 1, 2
), scores AS (
  SELECT d.post_id, p.label, p.prior + coalesce(s.s, 0) AS score
  FROM en d CROSS JOIN priors p LEFT JOIN sums s ON s.post_id = d.post_id AND s.label = p.label
), best AS (
  SELECT post_id, first(label ORDER BY score DESC, label) AS category FROM scores GROUP BY post_id
)
SELECT e.post_id, e.user_id, lower(regexp_replace(e.text, '[^a-zA-Z_ ]', '', 'g')) AS clean_text, b.category,
       CAST(CASE b.category WHEN '#music' THEN 1 WHEN '#movie' THEN 2 WHEN '#food' THEN 3
                            WHEN '#politics' THEN 4 WHEN '#sport' THEN 5 END AS INTEGER) AS category_id
FROM en e JOIN best b USING (post_id)

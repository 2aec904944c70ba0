-- uses: media_items, corpus_model
, cap_tf AS (
  SELECT media_id, term, count(*) AS tf
  FROM (SELECT media_id,
               unnest(list_filter(regexp_extract_all(lower(coalesce(caption, '')), '[a-z]+'),
                      lambda w: length(w) >= 3 AND NOT list_contains(stops, w))) AS term
        FROM manifest, stop_words)
  GROUP BY 1, 2
), sums AS (
  SELECT t.media_id, l.label, sum(t.tf * i.idf * l.loglik) AS s
  FROM cap_tf t JOIN corpus_idf i USING (term) JOIN loglik l USING (term) GROUP BY 1, 2
), scores AS (
  SELECT m.media_id, p.label, p.prior + coalesce(s.s, 0) AS score
  FROM manifest m CROSS JOIN priors p LEFT JOIN sums s ON s.media_id = m.media_id AND s.label = p.label
), best AS (
  SELECT media_id, first(label ORDER BY score DESC, label) AS topic FROM scores GROUP BY media_id
)
SELECT m.media_id, m.tag, b.topic, b.topic = '#' || m.tag AS agrees
FROM manifest m JOIN best b USING (media_id)

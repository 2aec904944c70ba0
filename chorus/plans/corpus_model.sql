-- TF-IDF features of the labelled corpus and the naive Bayes model fitted on them.
corpus_tokens AS (
  SELECT doc_id, label,
         list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z]+'),
                     lambda w: length(w) >= 3 AND NOT list_contains(stops, w)) AS tokens
  FROM topic_corpus, stop_words
),
corpus_tf AS (
  SELECT doc_id, term, count(*) AS tf
  FROM (SELECT doc_id, unnest(tokens) AS term FROM corpus_tokens) GROUP BY 1, 2
),
corpus_idf AS (
  SELECT term, count(*) AS df,
         ln(((SELECT count(*) FROM topic_corpus) + 1.0) / (count(*) + 1.0)) AS idf
  FROM corpus_tf GROUP BY term
),
corpus_weights AS (
  SELECT t.doc_id, c.label, t.term, t.tf, i.idf, t.tf * i.idf AS weight
  FROM corpus_tf t JOIN corpus_idf i USING (term) JOIN topic_corpus c USING (doc_id)
),
priors AS (
  SELECT label, ln((count(*) + 1.0) / ((SELECT count(*) FROM topic_corpus)
                                      + (SELECT count(DISTINCT label) FROM topic_corpus))) AS prior
  FROM topic_corpus GROUP BY label
),
w_ct AS (SELECT label, term, sum(weight) AS w FROM corpus_weights GROUP BY 1, 2),
w_c AS (SELECT label, sum(w) AS wc FROM w_ct GROUP BY 1),
loglik AS (
  SELECT p.label, v.term,
         ln((coalesce(x.w, 0) + 1.0) / (coalesce(c.wc, 0) + (SELECT count(*) FROM corpus_idf))) AS loglik
  FROM priors p CROSS JOIN corpus_idf v
  LEFT JOIN w_ct x ON x.label = p.label AND x.term = v.term
  LEFT JOIN w_c c ON c.label = p.label
)

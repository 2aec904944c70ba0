-- Opinion words, trimmed and lowercased, with their largest score.
lexicon AS (
  SELECT lower(trim(word)) AS word, max(score) AS score
  FROM word_lists WHERE list = 'opinion' AND score IS NOT NULL GROUP BY 1
)

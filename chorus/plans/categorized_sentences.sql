-- Sentences of every categorized post with their lexicon scores.
cat_once AS (
  SELECT * FROM categorized_posts QUALIFY row_number() OVER (PARTITION BY post_id) = 1
),
cat_lists AS (
  SELECT post_id, list_filter(list_transform(string_split_regex(text, '[.!?\r\n]'), lambda s: trim(s)),
                              lambda s: length(s) > 0) AS ss
  FROM cat_once WHERE text IS NOT NULL
),
cat_pieces AS (
  SELECT post_id, unnest(ss) AS sentence, generate_subscripts(ss, 1) AS position FROM cat_lists
),
cat_words AS (
  SELECT post_id, position, unnest(regexp_extract_all(lower(sentence), '[a-z]+')) AS word FROM cat_pieces
),
cat_word_scores AS (
  SELECT post_id, position, sum(coalesce(l.score, 0)) AS score
  FROM cat_words LEFT JOIN lexicon l USING (word) GROUP BY 1, 2
),
cat_sentences AS (
  SELECT p.post_id, CAST(p.position AS INTEGER) AS position, p.sentence,
         CAST(length(p.sentence) AS INTEGER) AS length,
         CAST(coalesce(s.score, 0) AS INTEGER) AS score,
         CAST(least(greatest(coalesce(s.score, 0), -2), 2) + 2 AS INTEGER) AS sentiment
  FROM cat_pieces p LEFT JOIN cat_word_scores s USING (post_id, position)
),
cat_doc AS (
  SELECT c.post_id, c.user_id, c.category_id,
         (SELECT first(s.sentiment ORDER BY s.length DESC, s.position) FROM cat_sentences s
          WHERE s.post_id = c.post_id) AS sentiment
  FROM cat_once c
)

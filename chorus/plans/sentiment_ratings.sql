-- uses: lexicon, categorized_sentences
SELECT post_id, user_id, category_id AS item_id, sentiment + 1.0 AS rating
FROM cat_doc WHERE category_id BETWEEN 1 AND 5 AND sentiment IS NOT NULL

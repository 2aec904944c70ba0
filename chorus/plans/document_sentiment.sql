-- uses: lexicon, categorized_sentences
SELECT post_id, sentiment,
       ['very negative', 'negative', 'neutral', 'positive', 'very positive'][sentiment + 1] AS sentiment_label
FROM cat_doc

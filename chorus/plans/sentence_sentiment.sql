-- uses: lexicon, categorized_sentences
SELECT post_id, position, sentence, length, score, sentiment FROM cat_sentences

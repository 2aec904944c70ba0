-- uses: corpus_model
SELECT doc_id, term, tf, idf, weight FROM corpus_weights

-- uses: corpus_model
SELECT doc_id, term, tf FROM corpus_tf

-- uses: corpus_model
SELECT doc_id, label, tokens FROM corpus_tokens

-- uses: corpus_model
, norms AS (SELECT doc_id, sqrt(sum(weight * weight)) AS nrm FROM corpus_weights GROUP BY 1)
SELECT doc_id, term, CASE WHEN nrm > 0 THEN weight / nrm ELSE 0.0 END AS norm_weight
FROM corpus_weights JOIN norms USING (doc_id)

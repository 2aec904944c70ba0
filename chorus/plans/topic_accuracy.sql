-- uses: corpus_model, categorized_scores
SELECT count(*) AS n, avg(CASE WHEN category = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM cat_posts JOIN cat_pred USING (post_id)

-- uses: corpus_model, categorized_scores
, totals AS (SELECT sum(n) AS total FROM cat_cells),
actual AS (SELECT label, sum(n) AS a, sum(CASE WHEN label = prediction THEN n END) AS tp FROM cat_cells GROUP BY 1),
predicted AS (SELECT prediction AS label, sum(n) AS p FROM cat_cells GROUP BY 1)
SELECT label, CAST(tp AS DOUBLE) / nullif(a, 0) AS tpr,
       CAST(p - tp AS DOUBLE) / nullif(total - a, 0) AS fpr
FROM actual JOIN predicted USING (label) CROSS JOIN totals

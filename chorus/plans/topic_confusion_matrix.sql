-- uses: corpus_model, categorized_scores
SELECT label, prediction, n FROM cat_cells

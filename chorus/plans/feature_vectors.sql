-- uses: feature_points
SELECT row_id, features, outcome FROM points

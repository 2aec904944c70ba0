-- Observations once each with all four features present.
points AS (
  SELECT row_id, [f1, f2, f3, f4] AS features, outcome
  FROM feature_rows
  WHERE f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL AND f4 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id) = 1
)

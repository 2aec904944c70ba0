SELECT i, j, sum(v) AS v FROM matrix_entries
WHERE matrix IN ('A', 'B') AND v IS NOT NULL GROUP BY i, j

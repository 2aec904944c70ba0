-- uses: valid_ratings
SELECT split, count(*) AS n FROM split_ratings GROUP BY split

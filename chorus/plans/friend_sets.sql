-- Directed links without self-links or repeats, and the undirected pairs they form.
links AS (
  SELECT DISTINCT user_id AS src, f AS dst
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id
),
pairs AS (
  SELECT least(src, dst) AS user_a, greatest(src, dst) AS user_b, count(*) = 2 AS reciprocal
  FROM links GROUP BY 1, 2
)

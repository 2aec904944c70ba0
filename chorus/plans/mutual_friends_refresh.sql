WITH lists AS (
  SELECT DISTINCT user_id AS src, dst FROM (SELECT user_id, unnest(friends) AS dst FROM friend_lists) WHERE dst <> user_id
), latest AS (
  SELECT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b, last(action ORDER BY changed_at, change_id) AS action
  FROM friend_changes WHERE user_id <> friend_id AND action IN ('add', 'remove') GROUP BY 1, 2
), links AS (
  SELECT 'before' AS state, src, dst FROM lists
  UNION ALL
  SELECT 'after', src, dst FROM lists ANTI JOIN latest ON a = least(src, dst) AND b = greatest(src, dst)
  UNION ALL
  SELECT 'after', unnest([a, b]), unnest([b, a]) FROM latest WHERE action = 'add'
), pairs AS (
  SELECT x.state, x.src AS user_a, x.dst AS user_b
  FROM links x JOIN links y ON x.state = y.state AND x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
), common AS (
  SELECT p.state, user_a, user_b, list(x.dst ORDER BY x.dst) AS mutual
  FROM pairs p JOIN links x ON x.state = p.state AND x.src = user_a
  JOIN links y ON y.state = p.state AND y.src = user_b AND y.dst = x.dst GROUP BY ALL
), found AS (
  SELECT p.*, coalesce(mutual, []) AS mutual FROM pairs p LEFT JOIN common USING (state, user_a, user_b)
)
SELECT user_a, user_b,
       CASE WHEN b.mutual IS NULL THEN 'made' WHEN n.mutual IS NULL THEN 'ended' ELSE 'changed' END AS change, n.mutual
FROM (SELECT * FROM found WHERE state = 'before') b FULL JOIN (SELECT * FROM found WHERE state = 'after') n USING (user_a, user_b)
WHERE b.mutual IS DISTINCT FROM n.mutual

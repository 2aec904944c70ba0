-- uses: friend_sets
SELECT p.user_a, p.user_b,
       coalesce((SELECT list(x.dst ORDER BY x.dst) FROM links x JOIN links y ON x.dst = y.dst
                 WHERE x.src = p.user_a AND y.src = p.user_b), []) AS mutual
FROM pairs p WHERE p.reciprocal

-- uses: corpus_model, categorized_scores
, mx AS (
  SELECT post_id, max(score) AS m, max(score) FILTER (WHERE label = '#music') AS sm FROM cat_scores GROUP BY 1
), prob AS (
  SELECT s.post_id, 1 / sum(exp(s.score - mx.sm) ORDER BY s.label) AS p
  FROM cat_scores s JOIN mx USING (post_id) GROUP BY s.post_id, mx.sm, mx.m
), lab AS (
  SELECT p, CASE WHEN category = '#music' THEN 1 ELSE 0 END AS y FROM prob JOIN cat_posts USING (post_id)
), counts AS (
  SELECT sum(y) AS npos, count(*) - sum(y) AS nneg FROM lab
), ranks AS (
  SELECT y, rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS r FROM lab
), roc AS (
  SELECT (sum(r) FILTER (WHERE y = 1) - npos * (npos + 1) / 2.0) / (npos * nneg) AS auc
  FROM ranks, counts GROUP BY npos, nneg
), thr AS (
  SELECT p, sum(y) AS pos, count(*) - sum(y) AS neg FROM lab GROUP BY p
), cum AS (
  SELECT p, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp FROM thr
), pts AS (
  SELECT p, tp / (SELECT npos FROM counts) AS rc, tp / (tp + fp) AS prec FROM cum
), seq AS (
  SELECT rc, prec, lag(rc, 1, 0) OVER (ORDER BY p DESC) AS rc0,
         lag(prec, 1, (SELECT prec FROM pts ORDER BY p DESC LIMIT 1)) OVER (ORDER BY p DESC) AS prec0
  FROM pts
)
SELECT CASE WHEN npos > 0 AND nneg > 0 THEN (SELECT auc FROM roc) END AS auc_roc,
       CASE WHEN npos > 0 AND nneg > 0 THEN (SELECT sum((rc - rc0) * (prec + prec0) / 2) FROM seq) END AS auc_pr,
       CAST(npos AS BIGINT) AS n_pos, CAST(nneg AS BIGINT) AS n_neg
FROM counts

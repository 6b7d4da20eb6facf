-- Accuracy, class-1 precision, recall and F1 (0 for a zero denominator) and
-- exact AUC per model and held-out study.
WITH c AS (
    SELECT model, fold,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM model_scores GROUP BY model, fold
), scored AS (
    SELECT model, fold, label,
           rank() OVER (PARTITION BY model, fold ORDER BY score)
             + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2.0 AS mid_rank
    FROM model_scores WHERE score IS NOT NULL
), a AS (
    SELECT model, fold,
           count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
           sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum
    FROM scored GROUP BY model, fold
)
SELECT c.fold AS study_id, c.model,
       (tp + tn)::DOUBLE / (tn + fp + fn + tp) AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rank_sum - a.p * (a.p + 1) / 2.0) / (a.p * a.n) END AS roc_auc,
       tn, fp, fn, tp
FROM c LEFT JOIN a ON a.model = c.model AND a.fold = c.fold

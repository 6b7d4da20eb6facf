-- Per model over all its rows: accuracy, exact AUC, sensitivity and
-- specificity (NULL for a zero denominator) and size.
WITH c AS (
    SELECT model,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) AS n_samples
    FROM model_scores GROUP BY model
), scored AS (
    SELECT model, label,
           rank() OVER (PARTITION BY model ORDER BY score)
             + (count(*) OVER (PARTITION BY model, score) - 1) / 2.0 AS mid_rank
    FROM model_scores WHERE score IS NOT NULL
), a AS (
    SELECT model, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
           sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum
    FROM scored GROUP BY model
)
SELECT c.model,
       (tp + tn)::DOUBLE / n_samples AS accuracy,
       CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rank_sum - a.p * (a.p + 1) / 2.0) / (a.p * a.n) END AS roc_auc,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS specificity,
       n_samples
FROM c LEFT JOIN a ON a.model = c.model

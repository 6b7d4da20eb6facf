-- Sensitivity, specificity, accuracy, exact AUC and size per model and study.
WITH g AS (
    SELECT model, 'cohort' AS group_type, study_id AS group_name, label, prediction, score
    FROM model_scores
), c AS (
    SELECT model, group_type, group_name,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) AS n_samples
    FROM g GROUP BY model, group_type, group_name
), scored AS (
    SELECT model, group_type, group_name, label,
           rank() OVER (PARTITION BY model, group_type, group_name ORDER BY score)
             + (count(*) OVER (PARTITION BY model, group_type, group_name, score) - 1) / 2.0 AS mid_rank
    FROM g WHERE score IS NOT NULL
), a AS (
    SELECT model, group_type, group_name,
           count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
           sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum
    FROM scored GROUP BY model, group_type, group_name
)
SELECT c.model, c.group_type, c.group_name,
       (tp + tn)::DOUBLE / n_samples AS accuracy,
       CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rank_sum - a.p * (a.p + 1) / 2.0) / (a.p * a.n) END AS roc_auc,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END AS specificity,
       n_samples
FROM c LEFT JOIN a USING (model, group_type, group_name)

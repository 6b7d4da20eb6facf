-- The model with the highest mean fold AUC (NULL last); the highest mean
-- accuracy only when every mean AUC is NULL; then the first name by code point.
WITH fold_acc AS (
    SELECT model, fold,
           (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) AS accuracy
    FROM model_scores GROUP BY model, fold
), scored AS (
    SELECT model, fold, label,
           rank() OVER (PARTITION BY model, fold ORDER BY score)
             + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2.0 AS mid_rank
    FROM model_scores WHERE score IS NOT NULL
), a AS (
    SELECT model, fold, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
           sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum
    FROM scored GROUP BY model, fold
), m AS (
    SELECT f.model, f.fold, f.accuracy,
           CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rank_sum - a.p * (a.p + 1) / 2.0) / (a.p * a.n) END AS roc_auc
    FROM fold_acc f LEFT JOIN a ON a.model = f.model AND a.fold = f.fold
), summary AS (
    SELECT model, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
           avg(roc_auc) AS mean_roc_auc, stddev_pop(roc_auc) AS std_roc_auc, count(*) AS n_folds
    FROM m GROUP BY model
)
SELECT model, mean_roc_auc, mean_accuracy
FROM summary
ORDER BY mean_roc_auc DESC NULLS LAST,
         CASE WHEN (SELECT count(mean_roc_auc) FROM summary) = 0 THEN mean_accuracy END DESC NULLS LAST,
         model
LIMIT 1

-- Per model: unweighted mean and sample sd (0 for one fold) of fold accuracy
-- and AUC; one NULL fold AUC makes both AUC figures NULL.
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
)
SELECT model,
       avg(accuracy) AS mean_accuracy,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(accuracy) END AS std_accuracy,
       CASE WHEN count(roc_auc) = count(*) THEN avg(roc_auc) END AS mean_roc_auc,
       CASE WHEN count(roc_auc) = count(*) THEN
            CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(roc_auc) END END AS std_roc_auc
FROM m GROUP BY model

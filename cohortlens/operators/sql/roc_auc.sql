-- Exact AUC by the rank-sum (Mann-Whitney) identity with mid-ranks for ties:
-- (sum of positive ranks - P(P+1)/2) / (P N); NULL when a class is missing.
WITH scored AS (
    SELECT model, fold, label,
           rank() OVER (PARTITION BY model, fold ORDER BY score)
             + (count(*) OVER (PARTITION BY model, fold, score) - 1) / 2.0 AS mid_rank
    FROM model_scores
    WHERE score IS NOT NULL
)
SELECT model, fold,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
            THEN (sum(mid_rank) FILTER (WHERE label = 1)
                  - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
                 / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0))
       END AS auc,
       count(*) FILTER (WHERE label = 1) AS n_pos,
       count(*) FILTER (WHERE label = 0) AS n_neg
FROM scored
GROUP BY model, fold

-- The model with the highest coalesce(AUC, accuracy) over all its rows;
-- ties go to the first name in code-point order.
WITH c AS (
    SELECT model, (count(*) FILTER (WHERE label = prediction))::DOUBLE / count(*) AS accuracy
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
       coalesce(CASE WHEN a.p > 0 AND a.n > 0 THEN (a.rank_sum - a.p * (a.p + 1) / 2.0) / (a.p * a.n) END,
                c.accuracy) AS criterion
FROM c LEFT JOIN a ON a.model = c.model
ORDER BY criterion DESC NULLS LAST, c.model
LIMIT 1

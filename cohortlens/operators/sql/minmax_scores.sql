-- Per model: (s - min) / (max - min + 1e-8) over its non-NULL scores.
SELECT score_id, model,
       (score - min(score) OVER (PARTITION BY model))
         / (max(score) OVER (PARTITION BY model) - min(score) OVER (PARTITION BY model) + 1e-8) AS scaled
FROM model_scores
WHERE score IS NOT NULL

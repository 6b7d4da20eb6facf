-- Human metabolomics cohorts, compared exactly (case and spaces matter).
SELECT study_id, matrix, raw_dir FROM cohorts
WHERE species = 'human' AND data_type = 'metabolomics'

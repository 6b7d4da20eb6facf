-- The cohort registry, values unchanged.
SELECT study_id, data_type, species, matrix, raw_dir, processed_prefix, notes FROM cohorts

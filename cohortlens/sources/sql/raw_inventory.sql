-- Per cohort: whether its raw folder holds data files (csv, tsv, txt, xlsx,
-- json in any case), how many, and the first five names by code point.
WITH files AS (
    SELECT c.study_id, substr(r.path, length(c.raw_dir) + 2) AS name
    FROM cohorts c JOIN raw_files r
      ON c.raw_dir IS NOT NULL AND starts_with(r.path, c.raw_dir || '/')
     AND strpos(substr(r.path, length(c.raw_dir) + 2), '/') = 0
     AND length(r.path) > length(c.raw_dir) + 1
), per AS (
    SELECT study_id, count(*) AS n_files,
           count(*) FILTER (WHERE regexp_matches(lower(name), '\.(csv|tsv|txt|xlsx|json)$')) AS n_data,
           list_sort(list(name) FILTER (WHERE regexp_matches(lower(name), '\.(csv|tsv|txt|xlsx|json)$'))) AS names
    FROM files GROUP BY study_id
)
SELECT c.study_id,
       CASE WHEN c.raw_dir IS NULL THEN 'no_dir'
            WHEN coalesce(p.n_files, 0) = 0 THEN 'missing'
            WHEN p.n_data = 0 THEN 'no_data' ELSE 'ok' END AS status,
       CASE WHEN c.raw_dir IS NOT NULL AND p.n_data > 0 THEN p.n_data ELSE 0 END AS n_data_files,
       CASE WHEN c.raw_dir IS NOT NULL AND p.n_data > 0 THEN list_slice(p.names, 1, 5)
            ELSE []::VARCHAR[] END AS first_files
FROM cohorts c LEFT JOIN per p ON p.study_id = c.study_id

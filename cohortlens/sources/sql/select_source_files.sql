-- Each profile's chosen files per study, ranked from 1: expanded takes the
-- first .txt by path (else the first .csv); intersect takes the datatable,
-- numbered files, then other .txt files, never metadata; paired takes the
-- datatable when it has more than one non-blank line, else the numbered
-- files; merged takes every *_datatable.txt.
WITH files AS (
    SELECT c.study_id, r.file_id, r.path, substr(r.path, length(c.raw_dir) + 2) AS name
    FROM cohorts c JOIN raw_files r
      ON c.raw_dir IS NOT NULL AND starts_with(r.path, c.raw_dir || '/')
     AND strpos(substr(r.path, length(c.raw_dir) + 2), '/') = 0
     AND length(r.path) > length(c.raw_dir) + 1
), nonblank AS (
    SELECT file_id, count(*) AS n FROM export_lines
    WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' GROUP BY file_id
), usable_datatable AS (
    SELECT DISTINCT f.study_id FROM files f JOIN nonblank b ON b.file_id = f.file_id
    WHERE f.name = f.study_id || '_datatable.txt' AND b.n > 1
), expanded AS (
    SELECT study_id, path, file_id,
           row_number() OVER (PARTITION BY study_id ORDER BY ends_with(name, '.txt') DESC, path) AS rn
    FROM files WHERE ends_with(name, '.txt') OR ends_with(name, '.csv')
), intersect_files AS (
    SELECT study_id, path, file_id,
           CASE WHEN starts_with(name, study_id || '_mwtab') THEN NULL
                WHEN name = study_id || '_datatable.txt' THEN 0
                WHEN starts_with(name, study_id || '_file_') AND ends_with(name, '.txt') THEN 1
                WHEN ends_with(name, '.txt') THEN 2 END AS prio
    FROM files
), paired_files AS (
    SELECT f.study_id, f.path, f.file_id FROM files f LEFT JOIN usable_datatable u ON u.study_id = f.study_id
    WHERE (u.study_id IS NOT NULL AND f.name = f.study_id || '_datatable.txt')
       OR (u.study_id IS NULL AND starts_with(f.name, f.study_id || '_file_') AND ends_with(f.name, '.txt'))
)
SELECT 'expanded' AS profile, study_id, path, file_id, 1::INTEGER AS file_rank FROM expanded WHERE rn = 1
UNION ALL
SELECT 'intersect', study_id, path, file_id,
       (row_number() OVER (PARTITION BY study_id ORDER BY prio, path))::INTEGER
FROM intersect_files WHERE prio IS NOT NULL
UNION ALL
SELECT 'paired', study_id, path, file_id, (row_number() OVER (PARTITION BY study_id ORDER BY path))::INTEGER
FROM paired_files
UNION ALL
SELECT 'merged', study_id, path, file_id, (row_number() OVER (PARTITION BY study_id ORDER BY path))::INTEGER
FROM files WHERE ends_with(name, '_datatable.txt')

-- Flexible statuses to 0/1: exact case and control sets, an exclusion set, then
-- runs of the letters A-Z with controls tried first.
WITH files AS (
    SELECT file_id, path, regexp_extract(path, '[^/]+$') AS name FROM raw_files
), meta AS (
    SELECT e.study_id, f.path, e.line_no, e.line
    FROM export_lines e JOIN files f ON f.file_id = e.file_id
    WHERE e.study_id IS NOT NULL AND starts_with(f.name, e.study_id || '_mwtab') AND ends_with(f.name, '.txt')
), recs AS (
    SELECT study_id, path, line_no,
           regexp_extract_all(line, '(?i)"Sample ID"\s*:\s*"[^"]+"\s*,\s*"Factors"\s*:\s*\{[^}]*\}') AS found
    FROM meta
), rec AS (
    SELECT study_id, path, line_no, unnest(range(1, len(found) + 1)) AS pos, unnest(found) AS rec FROM recs
), parsed AS (
    SELECT study_id, path, line_no, pos,
           regexp_replace(regexp_extract(rec, '(?i)"Sample ID"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
             AS sample_id,
           regexp_extract(rec, '(?i)"Factors"\s*:\s*\{([^}]*)\}', 1) AS factors
    FROM rec
), keyed AS (
    SELECT study_id, sample_id, path, line_no, pos,
           CASE
               WHEN regexp_matches(factors, '(?i)"Cognitive Status"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Cognitive Status"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
               WHEN regexp_matches(factors, '(?i)"Diagnosis"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Diagnosis"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
               WHEN regexp_matches(factors, '(?i)"Disease"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Disease"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
               WHEN regexp_matches(factors, '(?i)"Condition"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Condition"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
               WHEN regexp_matches(factors, '(?i)"Group"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Group"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
               WHEN regexp_matches(factors, '(?i)"Phenotype"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Phenotype"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
               WHEN regexp_matches(factors, '(?i)"Clinical status"\s*:\s*"[^"]+"')
               THEN regexp_replace(regexp_extract(factors, '(?i)"Clinical status"\s*:\s*"([^"]+)"', 1), '^\s+|\s+$', '', 'g')
           END AS status
    FROM parsed
), flexible_factors AS (
    SELECT study_id, sample_id, status FROM keyed
    WHERE status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id ORDER BY path DESC, line_no DESC, pos DESC) = 1
), u AS (
    SELECT study_id, sample_id, status, upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS u
    FROM flexible_factors
), labelled AS (
    SELECT study_id, sample_id, status,
           CASE WHEN u IN ('AD', 'ALZHEIMER', 'ALZHEIMER''S', 'PROBABLE AD') THEN 1
                WHEN u IN ('CN', 'CONTROL', 'COGNITIVELY NORMAL', 'HEALTHY') THEN 0
                WHEN u IN ('MCI', 'POSSIBLE AD', 'UNKNOWN', 'N/A') THEN NULL
                WHEN list_has_any(regexp_extract_all(u, '[A-Z]+'), ['CONTROL', 'CN', 'HEALTHY']) THEN 0
                WHEN list_has_any(regexp_extract_all(u, '[A-Z]+'), ['AD', 'ALZHEIMER', 'ALZHEIMERS']) THEN 1
           END AS label
    FROM u
)
SELECT study_id, sample_id, status, label FROM labelled WHERE label IS NOT NULL

-- Samples that the strict metadata of several studies gives different statuses.
WITH files AS (
    SELECT file_id, path, regexp_extract(path, '[^/]+$') AS name FROM raw_files
), meta AS (
    SELECT e.study_id, f.path, e.line_no, e.line
    FROM export_lines e JOIN files f ON f.file_id = e.file_id
    WHERE e.study_id IS NOT NULL AND starts_with(f.name, e.study_id || '_mwtab') AND ends_with(f.name, '.txt')
), recs AS (
    SELECT study_id, path, line_no,
           regexp_extract_all(line, '"Sample ID":"[^"]+",\s*"Factors":\{[^}]*\}') AS found
    FROM meta
), rec AS (
    SELECT study_id, path, line_no, unnest(range(1, len(found) + 1)) AS pos, unnest(found) AS rec FROM recs
), parsed AS (
    SELECT study_id, path, line_no, pos,
           regexp_replace(regexp_extract(rec, '"Sample ID":"([^"]+)"', 1), '^\s+|\s+$', '', 'g') AS sample_id,
           regexp_extract(rec, '"Factors":\{([^}]*)\}', 1) AS factors
    FROM rec
), strict_factors AS (
    SELECT study_id, sample_id,
           upper(regexp_replace(regexp_extract(factors, '"Cognitive Status":"([^"]+)"', 1),
                                '^\s+|\s+$', '', 'g')) AS status
    FROM parsed
    WHERE regexp_matches(factors, '"Cognitive Status":"[^"]+"')
    QUALIFY row_number() OVER (PARTITION BY study_id, sample_id ORDER BY path DESC, line_no DESC, pos DESC) = 1
)
SELECT sample_id, count(DISTINCT study_id) AS n_studies, list_sort(list(DISTINCT status)) AS statuses
FROM strict_factors GROUP BY sample_id HAVING count(DISTINCT status) > 1

-- Export lines without the html shell and one trailing carriage return;
-- paired_keep is false for blank lines and for a second non-blank line that
-- starts with "factors" in any case.
WITH u AS (
    SELECT file_id, line_no,
           regexp_replace(replace(replace(line, '<html><body><pre>', ''), '</pre></body></html>', ''),
                          '\r$', '') AS line
    FROM export_lines
), t AS (
    SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS trimmed FROM u
), r AS (
    SELECT *, CASE WHEN trimmed <> '' THEN
                   count(*) FILTER (WHERE trimmed <> '') OVER (PARTITION BY file_id ORDER BY line_no
                                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              END AS nonblank_no
    FROM t
)
SELECT file_id, line_no, line,
       NOT (trimmed = '' OR (nonblank_no = 2 AND lower(trimmed) LIKE 'factors%')) AS paired_keep
FROM r

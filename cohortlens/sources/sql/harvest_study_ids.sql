-- Candidate study ids: in JSON bodies, every string value whose trimmed text
-- starts with "ST" in any case and every scalar value of a study_id/studyid
-- key; in other bodies, alphanumeric tokens of five or more characters that
-- start with "ST"; plus three fixed ids. Distinct, trimmed, sorted.
WITH bodies AS (
    SELECT response_id, body, json_valid(body) AS is_json FROM search_responses WHERE body IS NOT NULL
), nodes AS (
    SELECT t.key, t.type, t.value::VARCHAR AS atom FROM bodies b, json_tree(b.body) t WHERE b.is_json
), from_json AS (
    SELECT regexp_replace(json_extract_string(atom, '$'), '^\s+|\s+$', '', 'g') AS id FROM nodes
    WHERE type = 'VARCHAR' AND upper(regexp_replace(json_extract_string(atom, '$'), '^\s+|\s+$', '', 'g')) LIKE 'ST%'
    UNION ALL
    SELECT regexp_replace(CASE WHEN type = 'VARCHAR' THEN json_extract_string(atom, '$') ELSE atom END,
                          '^\s+|\s+$', '', 'g')
    FROM nodes
    WHERE lower(key) IN ('study_id', 'studyid') AND type NOT IN ('OBJECT', 'ARRAY', 'NULL')
), from_text AS (
    SELECT unnest(regexp_split_to_array(body, '[^\pL\pN]+')) AS id FROM bodies WHERE NOT is_json
), ids AS (
    SELECT id FROM from_json
    UNION ALL SELECT id FROM from_text WHERE upper(id) LIKE 'ST%' AND length(id) >= 5
    UNION ALL SELECT unnest(['ST000046', 'ST000047', 'ST000462'])
)
SELECT DISTINCT id AS study_id, regexp_full_match(id, 'ST[0-9]{6}') AS is_valid
FROM ids WHERE id <> ''
ORDER BY study_id

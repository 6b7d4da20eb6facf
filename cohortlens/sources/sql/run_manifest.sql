-- Run reports without header and blank rows; accession trimmed.
SELECT run_row_id, trim(accession) AS accession, study_accession, fastq_ftp
FROM run_records
WHERE accession IS NOT NULL AND trim(accession) <> '' AND accession <> 'accession'

-- One row per field of the records that match their sound file's header in length.
-- uses: csv_records, csv_file_status
SELECT * EXCLUDE (field), CASE WHEN field NOT IN ('', 'NA', 'NaN') THEN field END AS value, CASE
    WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN 'bigint'
    WHEN regexp_full_match(value, '-?[0-9]{1,18}\.[0-9]+') THEN 'double'
    WHEN value IS NOT NULL THEN 'string'
END AS form
FROM (
    SELECT file_id, file_kind, fetched_at, record_no,
        unnest(header) AS column_name, unnest(fields) AS field
    FROM csv_records JOIN csv_file_status USING (file_id)
    WHERE status = 'ok' AND record_no > 0 AND len(fields) = len(header))

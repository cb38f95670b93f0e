-- Each file's header, and whether the file can be used.
-- uses: csv_records, csv_declared_columns
SELECT f.file_id, f.file_kind, f.fetched_at, r.fields AS header, CASE
    WHEN r.fields IS NULL THEN 'empty'
    WHEN list_unique(r.fields) = len(r.fields) AND list_has_all(r.fields, d.names) THEN 'ok'
    ELSE 'bad_header'
END AS status
FROM csv_files f
LEFT JOIN csv_records r ON r.file_id = f.file_id AND r.record_no = 0
LEFT JOIN (
    SELECT file_kind, list(column_name) AS names FROM csv_declared_columns GROUP BY file_kind
) d ON d.file_kind = f.file_kind

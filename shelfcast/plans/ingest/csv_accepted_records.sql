-- The records whose numbers are all well formed, as maps from header name to text.
-- uses: csv_fields, csv_declared_columns
SELECT file_id, file_kind, fetched_at, record_no,
    map_from_entries(list((column_name, value))) AS field
FROM csv_fields JOIN csv_declared_columns USING (file_kind, column_name)
GROUP BY ALL
HAVING bool_and(form IS NULL OR form IN ('bigint', declared_type) OR declared_type = 'string')

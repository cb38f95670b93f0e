-- uses: csv_file_status, csv_fields
SELECT file_id, column_no, column_name, CASE
        WHEN bool_or(form = 'string') THEN 'string'
        WHEN bool_and(form = 'bigint') THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(value) AS n_values,
    count(record_no) - count(value) AS n_nulls
FROM (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM csv_file_status WHERE status = 'ok')
LEFT JOIN csv_fields USING (file_id, column_name)
GROUP BY ALL

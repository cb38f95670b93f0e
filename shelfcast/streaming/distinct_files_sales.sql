-- The sales records of each distinct file text, once.
-- uses: load_sales_csv
SELECT * EXCLUDE (file_id)
FROM load_sales_csv
WHERE file_id IN (SELECT min(file_id) FROM csv_files WHERE file_kind = 'sales' GROUP BY csv_text)

-- uses: csv_records, csv_file_status, csv_accepted_records
SELECT file_id, file_kind, status, coalesce(accepted, 0) AS n_accepted,
    CASE WHEN status = 'ok' THEN total - n_accepted ELSE 0 END AS n_rejected
FROM csv_file_status
LEFT JOIN (SELECT file_id, count(*) - 1 AS total FROM csv_records GROUP BY ALL) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS accepted FROM csv_accepted_records GROUP BY ALL
) USING (file_id)

SELECT line_id,
       TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' ||
                regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' ||
                regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS DATE) AS ingest_date
FROM gateway_log_lines

-- uses: data_files
WITH last_loads AS (
    SELECT chain_id, run_date AS date, run_id, start_time, records_processed
    FROM run_log
    WHERE status = 'success'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY chain_id, run_date)
), days AS (
    SELECT chain_id, date, run_id, records_processed,
           count(*) AS file_count,
           count(*) FILTER (run_id IS NULL OR modified_at > start_time) AS late_files
    FROM data_files LEFT JOIN last_loads USING (chain_id, date)
    WHERE chain_id IN (SELECT chain_id FROM chain_config) AND date < '2025-03-17'
    GROUP BY ALL
)
SELECT chain_id, date,
       CASE WHEN run_id IS NULL THEN 'never_loaded'
            WHEN coalesce(records_processed, 0) = 0 THEN 'empty_load'
            WHEN late_files > 0 THEN 'late_files' END AS reason,
       file_count, late_files, run_id AS last_run_id
FROM days
WHERE reason IS NOT NULL

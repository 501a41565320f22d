SELECT chain_id, run_id, run_date, start_time, end_time, status, records_processed, error_message,
       run_id = max(run_id) OVER () AS is_latest,
       max(run_date) FILTER (status = 'success') OVER (PARTITION BY chain_id) AS last_success_date
FROM run_log
QUALIFY run_id = max(run_id) OVER (PARTITION BY chain_id)

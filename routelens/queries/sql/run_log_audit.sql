WITH days AS (
    SELECT chain_id, date,
           count(*) - count(run_id) AS stored_records,
           count(run_id) AS attempts,
           count(*) FILTER (status = 'failed') AS failures,
           first(status ORDER BY run_id DESC NULLS LAST) AS last_status,
           first(records_processed ORDER BY run_id DESC NULLS LAST) AS logged_records
    FROM (
        SELECT chain_id, run_date AS date, run_id, status, records_processed FROM run_log
        UNION ALL BY NAME SELECT chain_id, date FROM stored_hourly
        UNION ALL BY NAME SELECT chain_id, date FROM stored_daily
    )
    GROUP BY ALL
)
SELECT *,
       CASE WHEN attempts = 0 THEN 'not_logged'
            WHEN last_status <> 'success' THEN 'not_finished'
            WHEN coalesce(logged_records, 0) = stored_records THEN 'agrees'
            WHEN stored_records = 0 THEN 'rows_missing'
            ELSE 'count_differs' END AS finding
FROM days

WITH empty_hours AS (
    SELECT chain_id, start, hour_no - row_number() OVER (PARTITION BY chain_id ORDER BY hour_no) AS gap
    FROM (
        SELECT *, TIMESTAMP '2025-03-03' + to_hours(hour_no) AS start
        FROM (SELECT DISTINCT chain_id, unnest(range(14 * 24)) AS hour_no FROM chain_config)
    )
    ANTI JOIN swaps ON chain = chain_id AND date = start::DATE AND hour = hour(start)
)
SELECT chain_id, min(start) AS gap_start, max(start) + INTERVAL 1 HOUR AS gap_end, count(*) AS hours
FROM empty_hours
GROUP BY chain_id, gap

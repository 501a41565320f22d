-- uses: examined_swaps
WITH marked AS (
    SELECT chain_id, order_id, time,
           time > lag(time) OVER (PARTITION BY chain_id, order_id ORDER BY time) + INTERVAL 30 MINUTES AS after_pause
    FROM examined_swaps
    WHERE source = 'parquet' AND order_id IS NOT NULL AND time IS NOT NULL
)
SELECT chain_id, order_id, min(time) AS session_start, max(time) AS session_end, count(*) AS swap_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY chain_id, order_id ORDER BY time) AS pauses FROM marked
)
GROUP BY chain_id, order_id, pauses

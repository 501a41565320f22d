-- uses: legs
WITH attempts AS (
    SELECT chain_id, order_id, time, list(DISTINCT dex_name ORDER BY dex_name) AS names
    FROM legs
    WHERE order_id IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
)
SELECT chain_id, order_id, count(*) AS attempts, count(*) FILTER (names <> previous) AS reroutes,
       len(list_distinct(flatten(list(names)))) AS venues, min(time) AS first_time, max(time) AS last_time
FROM (SELECT *, lag(names) OVER (PARTITION BY chain_id, order_id ORDER BY time) AS previous FROM attempts)
GROUP BY ALL
HAVING count(*) > 1

-- uses: legs
WITH parts AS (
    SELECT chain_id, date, dex_name,
           if(min(coalesce(weight, -1)) OVER hop >= 0 AND sum(weight) OVER hop > 0,
              weight / nullif(sum(weight) OVER hop, 0),
              1 / count(DISTINCT dex_name) OVER hop
                / count(*) OVER (PARTITION BY swap_no, plan_no, sub_router_no, dex_name))
               / count(DISTINCT (plan_no, sub_router_no)) OVER (PARTITION BY swap_no) AS part
    FROM legs
    WINDOW hop AS (PARTITION BY swap_no, plan_no, sub_router_no)
)
SELECT chain_id, date, dex_name, sum(part) AS routed_swaps,
       sum(part) / sum(sum(part)) OVER (PARTITION BY chain_id, date) * 100 AS share
FROM parts
GROUP BY chain_id, date, dex_name

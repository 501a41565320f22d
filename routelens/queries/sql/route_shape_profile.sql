-- uses: legs
WITH shapes AS (
    SELECT chain_id, swap_no, count(DISTINCT plan_no)::INT AS plans, max(hops)::INT AS depth,
           count(*)::INT AS legs, count(DISTINCT dex_name)::INT AS venues
    FROM (SELECT *, count(DISTINCT sub_router_no) OVER (PARTITION BY swap_no, plan_no) AS hops FROM legs)
    GROUP BY ALL
)
SELECT chain_id, plans, depth, legs, venues, count(*) AS swap_count,
       count(*) / sum(count(*)) OVER (PARTITION BY chain_id) * 100 AS share
FROM shapes
GROUP BY chain_id, plans, depth, legs, venues

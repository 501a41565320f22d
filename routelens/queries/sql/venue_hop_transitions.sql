-- uses: legs
WITH hops AS MATERIALIZED (SELECT chain_id, swap_no, plan_no, sub_router_no, dex_name FROM legs)
SELECT a.chain_id, a.dex_name AS from_dex, b.dex_name AS to_dex, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.chain_id, a.dex_name) AS probability
FROM hops a JOIN hops b ON a.swap_no = b.swap_no AND a.plan_no = b.plan_no AND a.sub_router_no + 1 = b.sub_router_no
GROUP BY a.chain_id, a.dex_name, b.dex_name

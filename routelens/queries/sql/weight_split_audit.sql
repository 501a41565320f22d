-- uses: legs
SELECT chain_id, date,
       count(*) AS splits,
       count(*) FILTER (total IS NULL) AS unknown_splits,
       count(*) FILTER (total = 100) AS full_splits,
       count(*) FILTER (total < 100) AS under_splits,
       count(*) FILTER (total > 100) AS over_splits
FROM (
    SELECT chain_id, date, swap_no, plan_no, sub_router_no, if(count(weight) = count(*), sum(weight), NULL) AS total
    FROM legs
    GROUP BY ALL
)
GROUP BY ALL

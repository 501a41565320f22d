-- uses: examined_swaps
SELECT chain_id, date,
       CASE WHEN NOT configured THEN 'unconfigured_chain'
            WHEN request IS NULL THEN 'no_request'
            WHEN NOT allowed THEN 'excluded_token'
            WHEN allowed IS NULL THEN 'null_token'
            WHEN fault IS NOT NULL
              OR list_count(document ->> '$.swapInfo.routePlans[*].subRouters[*].dexes[*].dex') = 0 THEN 'no_legs'
            ELSE 'routed' END AS outcome,
       count(*) AS swap_count
FROM examined_swaps
WHERE source = 'parquet'
GROUP BY ALL

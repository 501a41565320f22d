-- uses: examined_swaps
WITH plans AS (
    SELECT chain_id, date, order_id, fault,
           unnest(json_extract(document, '$.swapInfo.routePlans[*]')
                  || json_extract(document, '$.swapInfo.routePlans.*')) AS plan
    FROM examined_swaps
    WHERE configured AND allowed AND source = 'parquet'
), hops AS (
    SELECT *, unnest(json_extract(plan, '$.subRouters[*]') || json_extract(plan, '$.subRouters.*')) AS hop FROM plans
), entries AS (
    SELECT *, try_cast(round_even(try_cast(entry ->> 'weight' AS DOUBLE), 0) AS INT) AS weight
    FROM (SELECT *, unnest(json_extract(hop, '$.dexes[*]') || json_extract(hop, '$.dexes.*')) AS entry FROM hops)
)
SELECT chain_id, date, replace(entry ->> 'dex', '"', '') AS dex_name,
       count(*) AS usage_count,
       coalesce(sum(weight), 0)::BIGINT AS total_weight,
       count(DISTINCT order_id) AS unique_orders,
       count(fault) AS recovered_legs
FROM entries
WHERE (entry ->> 'dex') IS NOT NULL
GROUP BY ALL

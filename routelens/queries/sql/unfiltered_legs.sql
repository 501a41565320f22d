-- The legs of both sources, on any chain and with any tokens.
-- uses: examined_swaps
WITH plans AS (
    SELECT * EXCLUDE (request, document, items), unnest(items) AS plan, generate_subscripts(items, 1)::INT AS plan_no
    FROM (SELECT *, json_extract(document, '$.swapInfo.routePlans[*]') AS items FROM examined_swaps)
    WHERE fault IS NULL
), hops AS (
    SELECT * EXCLUDE (plan, items), unnest(items) AS hop, generate_subscripts(items, 1)::INT AS sub_router_no
    FROM (SELECT *, json_extract(plan, '$.subRouters[*]') AS items FROM plans)
), entries AS (
    SELECT * EXCLUDE (hop, items), unnest(items) AS entry, generate_subscripts(items, 1)::INT AS entry_no
    FROM (SELECT *, json_extract(hop, '$.dexes[*]') AS items FROM hops)
)
SELECT * EXCLUDE (entry),
       replace(entry ->> 'dex', '"', '') AS dex_name,
       try_cast(round_even(try_cast(entry ->> 'weight' AS DOUBLE), 0) AS INT) AS weight
FROM entries
WHERE (entry ->> 'dex') IS NOT NULL

SELECT token,
       count(*) FILTER (exact) AS exact_swaps,
       count(DISTINCT order_id) FILTER (exact) AS exact_orders,
       count(chain) FILTER (NOT exact) AS near_swaps
FROM (
    SELECT *, list_contains([input_token, output_token], token) AS exact
    FROM (SELECT DISTINCT token FROM excluded_tokens)
    LEFT JOIN swaps ON lower(trim(token)) IN (lower(trim(input_token)), lower(trim(output_token)))
)
GROUP BY ALL

SELECT chain AS chain_id, date, hour,
       count(*) AS swap_count, count(request) AS with_request, count(DISTINCT order_id) AS unique_orders
FROM swaps
WHERE date BETWEEN '2025-03-10' AND '2025-03-13'
GROUP BY ALL

-- uses: legs
WITH selected AS (
    SELECT *, count(DISTINCT dex_name) OVER (PARTITION BY chain_id, selection, order_id) AS order_venues
    FROM (SELECT *, unnest([date::VARCHAR, 'all']) AS selection FROM legs)
)
SELECT chain_id, selection,
       count(*) AS total_usage,
       count(DISTINCT order_id) AS true_orders,
       count(DISTINCT (date, dex_name, order_id)) FILTER (order_id IS NOT NULL) AS summed_orders,
       count(DISTINCT order_id) FILTER (order_venues > 1) AS multi_venue_orders,
       summed_orders / nullif(true_orders, 0) AS overcount
FROM selected
GROUP BY chain_id, selection

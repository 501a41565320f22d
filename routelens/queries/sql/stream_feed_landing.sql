-- uses: scan_ndjson
SELECT chain AS chain_id, swap_feed.date,
       count(has_request) AS landed, count(*) - count(has_request) AS rejected,
       count(request) AS with_request, count(DISTINCT order_id) AS unique_orders
FROM swap_feed LEFT JOIN scan_ndjson USING (line_id)
GROUP BY chain, swap_feed.date

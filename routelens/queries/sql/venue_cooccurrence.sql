-- uses: swap_venues
WITH used AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY chain_id, dex_name) AS venue_swaps FROM swap_venues)
SELECT a.chain_id, a.dex_name AS dex_a, b.dex_name AS dex_b,
       count(*) AS swaps_both, a.venue_swaps AS swaps_a, b.venue_swaps AS swaps_b,
       count(*) * a.chain_swaps / (a.venue_swaps * b.venue_swaps) AS lift
FROM used a JOIN used b ON a.swap_no = b.swap_no AND a.dex_name < b.dex_name
GROUP BY a.chain_id, a.dex_name, b.dex_name, a.venue_swaps, b.venue_swaps, a.chain_swaps

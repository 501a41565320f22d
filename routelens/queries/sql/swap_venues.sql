-- Each swap's distinct venues, with the number of its chain's swaps that have legs.
-- uses: legs
SELECT *, count(DISTINCT swap_no) OVER (PARTITION BY chain_id) AS chain_swaps
FROM (SELECT DISTINCT chain_id, swap_no, dex_name FROM legs)

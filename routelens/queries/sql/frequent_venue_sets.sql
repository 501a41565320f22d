-- uses: swap_venues
WITH RECURSIVE used AS MATERIALIZED (FROM swap_venues),
occurrences AS (
    SELECT chain_id, chain_swaps, swap_no, [dex_name] AS names FROM used
    UNION ALL
    SELECT o.chain_id, o.chain_swaps, o.swap_no, list_append(o.names, u.dex_name)
    FROM occurrences o JOIN used u ON u.swap_no = o.swap_no AND u.dex_name > o.names[-1]
    QUALIFY count(*) OVER (PARTITION BY o.chain_id, o.names, u.dex_name) * 100 >= greatest(1000, o.chain_swaps)
)
SELECT chain_id, '"' || array_to_string(names, '","') || '"' AS venues, len(names)::INT AS set_size,
       count(*) AS swap_count, count(*) / chain_swaps AS support
FROM occurrences
WHERE len(names) > 1
GROUP BY chain_id, chain_swaps, names

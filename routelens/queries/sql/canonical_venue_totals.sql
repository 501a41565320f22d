-- uses: venue_name_variants
SELECT chain_id, name AS dex_name, count(*) AS spellings,
       sum(usage_count)::BIGINT AS usage_count,
       sum(total_weight)::BIGINT AS total_weight,
       sum(unique_orders)::BIGINT AS unique_orders,
       min(first_seen) AS first_seen,
       (20000 * sum(usage_count) // nullif(sum(sum(usage_count)) OVER (PARTITION BY chain_id), 0) + 1)
           // 2 / 100 AS percentage
FROM (
    SELECT stored_totals.*, coalesce(canonical_name, dex_name) AS name
    FROM stored_totals LEFT JOIN venue_name_variants USING (chain_id, dex_name)
)
GROUP BY chain_id, name

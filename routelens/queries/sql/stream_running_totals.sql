-- uses: merge_totals
SELECT chain_id, dex_name, usage_count, total_weight, first_seen,
       (row_number() OVER (PARTITION BY chain_id ORDER BY usage_count DESC, dex_name))::INT AS rank
FROM merge_totals

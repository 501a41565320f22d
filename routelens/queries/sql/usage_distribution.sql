SELECT chain_id, dex_name, usage_count,
       usage_count / nullif(sum(usage_count) OVER (PARTITION BY chain_id), 0) * 100 AS share
FROM stored_totals

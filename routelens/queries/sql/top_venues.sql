SELECT chain_id,
       (row_number() OVER (PARTITION BY chain_id ORDER BY usage_count DESC, dex_name))::INT AS rank,
       dex_name, usage_count, upper(chain_id) AS chain_label, format('{:,}', usage_count) AS usage_label
FROM stored_totals
QUALIFY rank <= 15

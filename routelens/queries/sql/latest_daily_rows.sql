SELECT chain_id,
       (row_number() OVER (PARTITION BY chain_id ORDER BY date DESC, dex_name))::INT AS position,
       * EXCLUDE (chain_id)
FROM stored_daily
QUALIFY position <= 10

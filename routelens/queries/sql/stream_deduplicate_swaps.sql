SELECT DISTINCT chain AS chain_id, * EXCLUDE (chain, file_id) FROM swaps

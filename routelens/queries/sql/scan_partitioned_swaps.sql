SELECT chain AS chain_id, * EXCLUDE (chain) FROM swaps WHERE chain = 'bsc'

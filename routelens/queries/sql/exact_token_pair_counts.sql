-- The counts that approx_heavy_token_pairs estimates, for all pairs.
SELECT chain AS chain_id, input_token, output_token, count(*) AS swaps,
       (sum(count(*)) OVER (PARTITION BY chain))::BIGINT AS chain_swaps
FROM swaps
WHERE input_token IS NOT NULL AND output_token IS NOT NULL
GROUP BY chain, input_token, output_token

-- Each traded pair of tokens that aren't excluded, in both directions.
SELECT DISTINCT chain AS chain_id,
       unnest([input_token, output_token]) AS token, unnest([output_token, input_token]) AS partner
FROM swaps
WHERE input_token IS NOT NULL AND input_token NOT IN (SELECT token FROM excluded_tokens)
  AND output_token IS NOT NULL AND output_token NOT IN (SELECT token FROM excluded_tokens)

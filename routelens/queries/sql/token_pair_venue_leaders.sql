-- uses: legs
SELECT chain_id, input_token, output_token,
       (row_number() OVER (pair ORDER BY count(*) DESC, dex_name))::INT AS rank,
       dex_name,
       count(*) AS usage_count,
       (sum(count(*)) OVER pair)::BIGINT AS pair_usage,
       (20000 * usage_count // pair_usage + 1) // 2 / 100 AS percentage
FROM legs
WHERE input_token IS NOT NULL AND output_token IS NOT NULL
GROUP BY chain_id, input_token, output_token, dex_name
WINDOW pair AS (PARTITION BY chain_id, input_token, output_token)
QUALIFY rank <= 3

SELECT dex_name,
       sum(if(chain_id = 'bsc', usage_count, 0))::BIGINT AS bsc_usage,
       sum(if(chain_id = 'eth', usage_count, 0))::BIGINT AS eth_usage,
       sum(if(chain_id = 'base', usage_count, 0))::BIGINT AS base_usage,
       sum(if(chain_id = 'sol', usage_count, 0))::BIGINT AS sol_usage,
       sum(usage_count)::BIGINT AS total_usage,
       count(*) AS chains,
       first(chain_id ORDER BY usage_count DESC, chain_id) AS main_chain
FROM stored_totals
WHERE chain_id IN ('bsc', 'eth', 'base', 'sol')
GROUP BY ALL

SELECT if(grouping(chain_id) = 1, 'all', 'chain') AS scope, coalesce(chain_id, 'all') AS chain_id,
       min(date) AS earliest, max(date) AS latest,
       count(*) AS records, count(DISTINCT date) AS days, count(DISTINCT dex_name) AS dexes
FROM stored_daily
GROUP BY ROLLUP (chain_id)

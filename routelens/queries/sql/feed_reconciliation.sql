-- uses: scan_ndjson
WITH parquet AS (SELECT chain AS chain_id, date, hour, order_id, input_token, output_token, block_time FROM swaps),
     feed AS (SELECT chain_id, date, hour, order_id, input_token, output_token, block_time FROM scan_ndjson)
SELECT chain_id, date,
       count(*) FILTER (side = 'both') AS matched,
       count(*) FILTER (side = 'parquet') AS only_parquet,
       count(*) FILTER (side = 'feed') AS only_feed
FROM (
    SELECT 'both' AS side, * FROM (FROM parquet INTERSECT ALL FROM feed)
    UNION ALL SELECT 'parquet', * FROM (FROM parquet EXCEPT ALL FROM feed)
    UNION ALL SELECT 'feed', * FROM (FROM feed EXCEPT ALL FROM parquet)
)
GROUP BY ALL

-- uses: examined_swaps
SELECT chain_id, date, hour, order_id, file_id, request, fault AS reason
FROM examined_swaps
WHERE source = 'parquet' AND fault IS NOT NULL

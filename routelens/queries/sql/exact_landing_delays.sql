-- The sorted delays whose quantiles approx_delay_quantiles estimates.
-- uses: examined_swaps
SELECT chain_id, date, list_sort(list((epoch_us(modified_at) - epoch_us(time)) / 1e6)) AS delays
FROM examined_swaps JOIN source_files USING (file_id)
WHERE time IS NOT NULL
GROUP BY ALL

SELECT chain AS chain_id, wait_hours, count(*) AS swap_count,
       if(wait_hours IS NULL, NULL, sum(count(*)) OVER (whole_chain ORDER BY wait_hours NULLS LAST))
           / sum(count(*)) OVER whole_chain * 100 AS completeness
FROM (
    SELECT chain, ceil((epoch(modified_at) - epoch(date + 1)) / 3600)::BIGINT AS hours_late,
           if(hours_late < 0, 0, hours_late) AS wait_hours
    FROM swaps LEFT JOIN source_files USING (file_id)
    WHERE date <= '2025-03-13'
)
GROUP BY chain, wait_hours
WINDOW whole_chain AS (PARTITION BY chain)

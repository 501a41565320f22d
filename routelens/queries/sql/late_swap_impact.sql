-- uses: examined_swaps
SELECT chain_id, date,
       count(*) AS swap_count,
       count(*) FILTER (epoch_us(modified_at) > epoch_us(date + INTERVAL 33 HOUR)) AS missed_by_run,
       count(*) FILTER (path IS NULL) AS unlisted,
       count(*) FILTER (time IS NULL) AS no_time,
       count(*) FILTER (time::DATE <> date OR hour(time) <> hour) AS wrong_hour,
       count(*) FILTER (time::DATE <> date) AS wrong_day
FROM examined_swaps LEFT JOIN source_files USING (file_id)
WHERE source = 'parquet'
GROUP BY ALL

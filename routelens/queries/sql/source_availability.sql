-- uses: data_files
SELECT chain_id, date,
       count(file_id) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(DISTINCT hour) AS hours_covered,
       count(file_id) = 0 AS missing
FROM (SELECT DISTINCT chain_id, DATE '2025-03-10' + unnest(range(7))::INT AS date FROM chain_config)
LEFT JOIN data_files USING (chain_id, date)
GROUP BY ALL

-- The listed files that lie where swaps belong, with their folder keys.
SELECT *, parts[1][7:] AS chain_id, try_cast(parts[2][6:] AS DATE) AS date, try_cast(parts[3][6:] AS INT) AS hour
FROM (SELECT *, string_split(path, '/') AS parts FROM source_files)
WHERE regexp_full_match(path, 'chain=[^/]*/date=\d{4}-\d\d-\d\d/hour=\d{1,2}/[^/]*\.parquet')

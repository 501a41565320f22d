-- uses: examined_swaps
WITH objects AS (
    SELECT chain_id, date,
           unnest(['request', 'swapInfo']) AS owner, unnest([document::JSON, document -> 'swapInfo']) AS object
    FROM examined_swaps
    WHERE source = 'parquet'
), fields AS (
    SELECT *, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT chain_id, owner AS parent, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS swap_count, min(date) AS first_date, max(date) AS last_date
FROM fields
GROUP BY ALL

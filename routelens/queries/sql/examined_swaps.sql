-- The swaps of both sources, numbered, with their block time, request fault and whether the filters pass them.
-- uses: scan_ndjson
SELECT *,
       row_number() OVER () AS swap_no,
       1 = row_number() OVER (PARTITION BY source, chain_id, date, hour, order_id, input_token, output_token,
                                           request, block_time) AS first_copy,
       CASE WHEN regexp_full_match(trim(block_time), '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(trim(block_time) AS TIMESTAMP)
            WHEN regexp_full_match(trim(block_time), '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(trim(block_time) AS TIMESTAMPTZ)))
       END AS time,
       CASE WHEN request IS NOT NULL AND document IS NULL THEN 'invalid_json'
            WHEN NOT list_has_all(['OBJECT', 'NULL'],
                                  [json_type(document), json_type(document, '$.swapInfo')]
                                  || json_type(document, '$.swapInfo.routePlans[*]')
                                  || json_type(document, '$.swapInfo.routePlans[*].subRouters[*]')
                                  || json_type(document, '$.swapInfo.routePlans[*].subRouters[*].dexes[*]'))
              OR NOT list_has_all(['ARRAY', 'NULL'],
                                  [json_type(document, '$.swapInfo.routePlans')]
                                  || json_type(document, '$.swapInfo.routePlans[*].subRouters')
                                  || json_type(document, '$.swapInfo.routePlans[*].subRouters[*].dexes'))
            THEN 'wrong_shape'
       END AS fault,
       chain_id IN (SELECT chain_id FROM chain_config) AS configured,
       input_token NOT IN (SELECT token FROM excluded_tokens)
           AND output_token NOT IN (SELECT token FROM excluded_tokens) AS allowed
FROM (
    SELECT *, if(json_valid(request), request, NULL) AS document
    FROM (
        SELECT 'parquet' AS source, chain AS chain_id, * EXCLUDE (chain) FROM swaps
        UNION ALL BY NAME
        SELECT 'feed' AS source, * FROM scan_ndjson
    )
)

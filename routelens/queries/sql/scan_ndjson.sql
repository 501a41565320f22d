-- The feed's lines that are JSON objects, as swaps.
SELECT line_id, chain AS chain_id, date, hour,
       record ->> 'orderId' AS order_id,
       record ->> 'inputToken' AS input_token,
       record ->> 'outputToken' AS output_token,
       record ->> 'BlockTime' AS block_time,
       record ->> 'request' AS request,
       (record ->> 'request') IS NOT NULL AS has_request
FROM (SELECT *, if(json_valid(line), line, NULL) AS record FROM swap_feed)
WHERE json_type(record) = 'OBJECT'

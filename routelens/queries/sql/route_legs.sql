-- uses: legs
SELECT chain_id, date, hour, order_id, input_token, output_token, plan_no, sub_router_no, entry_no, dex_name, weight
FROM legs

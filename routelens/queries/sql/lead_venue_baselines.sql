-- The part of lead_venue_classifier that doesn't depend on the model.
-- uses: legs
WITH leads AS (
    SELECT chain_id, input_token, output_token, date <= '2025-03-13' AS training, swap_no,
           first(dex_name ORDER BY plan_no, sub_router_no, entry_no) AS venue
    FROM legs
    WHERE input_token IS NOT NULL AND output_token IS NOT NULL
    GROUP BY ALL
), commonest AS (
    SELECT chain_id, first(venue ORDER BY swaps DESC, venue) AS favourite
    FROM (SELECT chain_id, venue, count(*) AS swaps FROM leads WHERE training GROUP BY ALL)
    GROUP BY ALL
)
SELECT chain_id, input_token, output_token, count(*) AS swap_count, count(*) FILTER (venue = favourite) AS baseline_hits
FROM leads LEFT JOIN commonest USING (chain_id)
WHERE NOT training
GROUP BY ALL

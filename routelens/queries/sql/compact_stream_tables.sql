-- uses: daily_share, stream_sliding_venue_usage, stream_order_sessions
SELECT 'session' AS kind, chain_id, order_id AS subject, session_start AS start_time, session_end,
       swap_count AS item_count, NULL::BIGINT AS total_weight, NULL::BIGINT AS unique_orders
FROM stream_order_sessions
UNION ALL
SELECT 'daily', chain_id, dex_name, date::TIMESTAMP, NULL, usage_count, total_weight, unique_orders FROM daily_share
UNION ALL
SELECT 'window', chain_id, dex_name, window_start, NULL, usage_count, total_weight, NULL FROM stream_sliding_venue_usage

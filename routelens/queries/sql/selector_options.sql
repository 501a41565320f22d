SELECT kind, value, (row_number() OVER (PARTITION BY kind ORDER BY value))::INT AS position
FROM (
    SELECT 'date' AS kind, date::VARCHAR AS value FROM stored_daily
    UNION SELECT 'chain', chain_id FROM stored_daily
)

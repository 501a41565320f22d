-- uses: unfiltered_legs, stream_incremental_ingest
WITH earlier_legs AS (
    SELECT *, bool_or(allowed IS NOT TRUE) OVER (PARTITION BY chain_id, date) AS affected
    FROM unfiltered_legs
    WHERE source = 'parquet' AND configured
      AND input_token NOT IN (SELECT token FROM excluded_tokens WHERE note = 'test token')
      AND output_token NOT IN (SELECT token FROM excluded_tokens WHERE note = 'test token')
), changes AS (
    SELECT chain_id, bucket, dex_name, min(date) FILTER (allowed AND bucket = 'all') AS first_seen,
           count(*) FILTER (allowed IS NOT TRUE) AS removed_legs, bool_or(affected AND bucket <> 'all') AS restated
    FROM (
        SELECT *, unnest([printf('%s %02d:00', date::VARCHAR, hour), date::VARCHAR, 'all']) AS bucket FROM earlier_legs
    )
    GROUP BY chain_id, bucket, dex_name
)
SELECT * FROM stream_incremental_ingest JOIN changes USING (chain_id, bucket, dex_name)

-- uses: legs
SELECT chain_id, time_bucket(INTERVAL 15 MINUTES, time) - to_minutes(earlier) AS window_start, dex_name,
       count(*) AS usage_count, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM legs WHERE time IS NOT NULL)
GROUP BY ALL

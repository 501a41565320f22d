WITH ranked AS (
    SELECT *, sum(usage_count) OVER whole_day AS day_usage, usage_count / day_usage * 100 AS share,
           row_number() OVER (whole_day ORDER BY usage_count DESC, dex_name) AS place,
           sum(usage_count) OVER (whole_day ORDER BY usage_count DESC, dex_name) AS usage_so_far
    FROM stored_daily
    WHERE usage_count > 0
    WINDOW whole_day AS (PARTITION BY chain_id, date)
)
SELECT chain_id, date, count(*) AS venues, sum(share * share) AS hhi, sum(share) FILTER (place <= 3) AS top3_share,
       min(place) FILTER (10 * usage_so_far >= 9 * day_usage) AS venues_for_90
FROM ranked
GROUP BY ALL

WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY chain_id, week_start ORDER BY usage_count DESC, dex_name))::INT AS rank
    FROM (
        SELECT chain_id, date_trunc('week', date)::DATE AS week_start, dex_name, sum(usage_count)::BIGINT AS usage_count
        FROM stored_daily
        GROUP BY ALL
    )
)
SELECT this.*, earlier.usage_count AS previous_usage, earlier.rank AS previous_rank,
       earlier.rank - this.rank AS rank_gain,
       this.rank <= 15 AND (earlier.rank IS NULL OR earlier.rank > 15) AS entered_top
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.chain_id = this.chain_id AND earlier.dex_name = this.dex_name AND earlier.week_start = this.week_start - 7

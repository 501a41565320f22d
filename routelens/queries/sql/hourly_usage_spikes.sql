WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY chain_id ORDER BY date) AS day_no FROM stored_hourly)
SELECT this.chain_id, this.date, this.hour, this.dex_name, this.usage_count,
       median(coalesce(earlier.usage_count, 0))::BIGINT AS baseline
FROM (SELECT *, day_no - unnest(range(1, 8)) AS earlier_day FROM numbered WHERE day_no > 7 AND usage_count >= 20) this
LEFT JOIN numbered earlier
  ON earlier.chain_id = this.chain_id AND earlier.dex_name = this.dex_name AND earlier.hour = this.hour
 AND earlier.day_no = this.earlier_day
GROUP BY ALL
HAVING this.usage_count > 5 * baseline

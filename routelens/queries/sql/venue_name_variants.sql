SELECT chain_id, dex_name, match_key,
       first(dex_name) OVER (spellings ORDER BY usage_count DESC, dex_name) AS canonical_name,
       usage_count,
       (sum(usage_count) OVER spellings)::BIGINT AS group_usage
FROM (
    SELECT *, translate(regexp_replace(dex_name, '[ _-]', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS match_key
    FROM stored_totals
)
WINDOW spellings AS (PARTITION BY chain_id, match_key)
QUALIFY count(*) OVER spellings > 1

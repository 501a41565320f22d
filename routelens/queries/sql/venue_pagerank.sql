-- uses: venue_hop_transitions
WITH RECURSIVE nodes AS (
    SELECT *, count(*) OVER (PARTITION BY chain_id) AS n
    FROM (SELECT DISTINCT chain_id, unnest([from_dex, to_dex]) AS dex_name FROM venue_hop_transitions)
), matrix AS MATERIALIZED (
    SELECT a.chain_id, a.n, a.dex_name AS source, b.dex_name AS target,
           if(count(probability) OVER (PARTITION BY a.chain_id, a.dex_name) = 0,
              1 / a.n, coalesce(probability, 0)) AS share
    FROM nodes a
    JOIN nodes b USING (chain_id)
    LEFT JOIN venue_hop_transitions t ON t.chain_id = a.chain_id AND from_dex = a.dex_name AND to_dex = b.dex_name
), scores AS (
    SELECT 0 AS step, chain_id, dex_name, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, m.chain_id, target, 0.15 / n + 0.85 * sum(score * share)
    FROM scores s JOIN matrix m ON m.chain_id = s.chain_id AND source = dex_name
    WHERE step < 20
    GROUP BY step, m.chain_id, target, n
)
SELECT chain_id, dex_name, score FROM scores WHERE step = 20

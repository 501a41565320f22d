-- uses: token_links
WITH RECURSIVE tokens AS (
    SELECT chain_id, token,
           first(token) OVER (PARTITION BY chain_id ORDER BY count(*) FILTER (partner <> token) DESC, token) AS hub
    FROM token_links
    GROUP BY chain_id, token
), reached (chain_id, token, hops) USING KEY (chain_id, token) AS (
    SELECT chain_id, token, 0 FROM tokens WHERE token = hub
    UNION ALL
    SELECT DISTINCT l.chain_id, l.partner, frontier.hops + 1
    FROM reached frontier
    JOIN token_links l ON l.chain_id = frontier.chain_id AND l.token = frontier.token
    ANTI JOIN recurring.reached known ON known.chain_id = l.chain_id AND known.token = l.partner
)
SELECT chain_id, token, hub, hops FROM tokens LEFT JOIN reached USING (chain_id, token)

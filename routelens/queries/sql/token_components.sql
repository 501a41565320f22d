-- uses: token_links
WITH RECURSIVE labels (chain_id, token, component) USING KEY (chain_id, token) AS (
    SELECT DISTINCT chain_id, token, token FROM token_links
    UNION ALL
    SELECT l.chain_id, l.partner, min(changed.component)
    FROM labels changed
    JOIN token_links l ON l.chain_id = changed.chain_id AND l.token = changed.token
    JOIN recurring.labels known ON known.chain_id = l.chain_id AND known.token = l.partner
    WHERE changed.component < known.component
    GROUP BY l.chain_id, l.partner
)
SELECT *, count(*) OVER (PARTITION BY chain_id, component) AS component_size FROM labels

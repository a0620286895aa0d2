-- Every call with its parent, its number of children and its own steps.
-- uses: mainnet_calls
WITH linked AS (
    SELECT c.*, p.trace_id AS parent_id, p.address AS parent_address
    FROM mainnet_calls c
    LEFT JOIN mainnet_calls p
        ON p.block_number = c.block_number
        AND p.path = if(c.path[-1] IN ('v', 'f'), NULL, list_resize(c.path, len(c.path) - 1))
), children AS (
    SELECT block_number, parent_id AS trace_id, count(*) AS n, sum(steps) AS total
    FROM linked
    GROUP BY ALL
)
SELECT
    linked.*,
    coalesce(n, 0) AS n_children,
    (steps - coalesce(total, 0))::BIGINT AS individual_steps
FROM linked LEFT JOIN children USING (block_number, trace_id)

-- Builtin uses credited to each call's contract and debited from its parent's.
-- uses: linked_calls, builtin_prices
WITH counted AS (
    SELECT
        address, parent_address,
        unnest(map_keys(execution_resources.builtin_instance_counter)) AS builtin,
        unnest(map_values(execution_resources.builtin_instance_counter)) AS uses
    FROM linked_calls
), postings AS (
    SELECT address AS contract, builtin, uses FROM counted
    UNION ALL
    SELECT parent_address, builtin, -uses FROM counted WHERE parent_address IS NOT NULL
)
SELECT
    contract, builtin,
    sum(uses)::BIGINT AS own_uses,
    (own_uses::DECIMAL(30, 0) * price)::DECIMAL(38, 2) AS builtin_gas
FROM postings JOIN builtin_prices USING (builtin)
GROUP BY contract, builtin, price
HAVING own_uses != 0

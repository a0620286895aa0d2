-- Each block's traced execution steps against those that its transactions report.
-- uses: linked_calls, mainnet_transactions
SELECT
    block_number, actual_steps, expected_steps,
    actual_steps - expected_steps AS step_gap,
    coalesce(step_gap = 0, false) AS ok
FROM (
    SELECT block_number, sum(n_steps)::BIGINT AS expected_steps
    FROM mainnet_transactions GROUP BY ALL
) LEFT JOIN (
    SELECT block_number, sum(individual_steps)::BIGINT AS actual_steps
    FROM linked_calls WHERE is_execution GROUP BY ALL
) USING (block_number)

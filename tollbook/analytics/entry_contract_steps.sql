-- Own steps per contract and the contract that was called first on the path.
-- uses: linked_calls
SELECT
    entry.address AS entry_contract,
    c.address AS contract,
    count(*) AS n_calls,
    count(DISTINCT (entry.block_number, entry.trace_id)) AS n_entry_calls,
    sum(c.individual_steps)::BIGINT AS own_steps
FROM linked_calls c
JOIN linked_calls entry ON entry.block_number = c.block_number AND entry.path = c.path[1:3]
WHERE c.is_execution AND len(c.path) >= 3
GROUP BY 1, 2

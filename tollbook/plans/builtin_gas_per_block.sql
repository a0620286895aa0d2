-- The builtin gas of each block that has any counter entry.
-- uses: builtin_entries
SELECT block_number, sum(cost)::DECIMAL(38, 2) AS builtin_gas FROM builtin_entries GROUP BY ALL

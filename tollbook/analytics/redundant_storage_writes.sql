-- Each contract's billed entries, and those that repeat the slot's previous value.
-- uses: listed_entries, storage_diffs_load
SELECT contract, n_writes, coalesce(n_repeats, 0) AS n_redundant,
    n_redundant / n_writes AS redundant_share
FROM (
    SELECT contract, sum(updates_per_block)::BIGINT AS n_writes FROM storage_diffs_load GROUP BY ALL
) LEFT JOIN (
    SELECT contract, count(*) AS n_repeats
    FROM (
        FROM listed_entries
        WINDOW slot AS (
            PARTITION BY contract, storage_key ORDER BY block_number, nth_diff, nth_entry
        )
        QUALIFY row_number() OVER slot > 1
            AND storage_value IS NOT DISTINCT FROM lag(storage_value) OVER slot
    )
    GROUP BY ALL
) USING (contract)

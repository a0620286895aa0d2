-- The entry that each block listed last for each slot.
-- uses: listed_entries
SELECT block_number, contract, storage_key, storage_value
FROM listed_entries
QUALIFY row_number() OVER (
    PARTITION BY block_number, contract, storage_key ORDER BY nth_diff DESC, nth_entry DESC
) = 1

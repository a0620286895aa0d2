-- Every value that a slot held, and the blocks in which it did.
-- uses: slot_writes
WITH numbered AS (
    SELECT
        *,
        row_number() OVER slot AS nth,
        count(*) OVER (PARTITION BY contract, storage_key) AS n,
        lag(storage_value) OVER slot AS previous_value
    FROM slot_writes
    WINDOW slot AS (PARTITION BY contract, storage_key ORDER BY block_number)
)
SELECT
    contract, storage_key,
    block_number AS from_block,
    lead(block_number) OVER slot AS to_block,
    storage_value,
    coalesce(lead(nth) OVER slot, n + 1) - nth AS n_writes
FROM numbered
WHERE nth = 1 OR storage_value IS DISTINCT FROM previous_value
WINDOW slot AS (PARTITION BY contract, storage_key ORDER BY block_number)

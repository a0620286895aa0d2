-- The latest value of every slot, and the blocks that wrote it.
-- uses: slot_writes
SELECT
    contract, storage_key, storage_value,
    min(block_number) OVER slot AS first_block,
    max(block_number) OVER slot AS last_block,
    count(*) OVER slot AS n_blocks
FROM slot_writes
WINDOW slot AS (PARTITION BY contract, storage_key)
QUALIFY block_number = last_block

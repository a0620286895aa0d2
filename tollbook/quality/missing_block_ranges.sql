-- The runs of blocks that each feed lacks between the first and the last header.
-- uses: mainnet_calls, mainnet_transactions, usable_updates
WITH expected AS (
    SELECT unnest(['traces', 'chain_transactions', 'state_updates']) AS feed, block_number
    FROM (
        SELECT unnest(generate_series(min(block_number), max(block_number))) AS block_number
        FROM block_headers
    )
), lacking AS (
    SELECT * FROM expected
    EXCEPT SELECT 'traces', block_number FROM mainnet_calls
    EXCEPT SELECT 'chain_transactions', block_number FROM mainnet_transactions
    EXCEPT SELECT 'state_updates', block_number FROM usable_updates
)
SELECT
    feed, min(block_number) AS first_block, max(block_number) AS last_block, count(*) AS n_blocks
FROM (
    SELECT *, block_number - row_number() OVER (PARTITION BY feed ORDER BY block_number) AS run
    FROM lacking
)
GROUP BY feed, run

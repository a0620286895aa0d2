-- Every address in the feeds, its spellings and where it was seen.
WITH seen AS (
    SELECT unnest([contract, caller]) AS spelling, 'traces' AS feed
    FROM traces WHERE chain_id = 'mainnet'
    UNION ALL
    SELECT sender, 'transactions' FROM chain_transactions WHERE chain_id = 'mainnet'
    UNION ALL
    SELECT unnest([diff.address FOR diff IN state_diff.storage_diffs]), 'state_updates'
    FROM state_updates WHERE error IS NULL
)
SELECT
    contract,
    '0x' || repeat('0', greatest(64 - length(contract[3:]), 0)) || contract[3:] AS padded_address,
    count(DISTINCT spelling) AS n_spellings,
    bool_or(feed = 'traces') AS in_traces,
    bool_or(feed = 'transactions') AS in_transactions,
    bool_or(feed = 'state_updates') AS in_state_updates
FROM (SELECT *, regexp_replace(lower(spelling), '^0x0*([0-9a-f])', '0x\1') AS contract FROM seen)
WHERE spelling IS NOT NULL
GROUP BY contract

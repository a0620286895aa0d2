-- The slots with at least a thousandth of all writes.
-- uses: listed_entries
SELECT
    contract, storage_key,
    count(*) AS approx_writes,
    (sum(count(*)) OVER ())::BIGINT AS total_writes
FROM listed_entries
GROUP BY contract, storage_key
QUALIFY approx_writes * 1000 >= total_writes

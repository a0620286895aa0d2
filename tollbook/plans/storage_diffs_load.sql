-- Storage entries written per block and contract.
-- uses: usable_updates
SELECT
    block_number,
    regexp_replace(lower(diff.address), '^0x0*([0-9a-f])', '0x\1') AS contract,
    sum(len(diff.storage_entries))::BIGINT AS updates_per_block
FROM (SELECT block_number, unnest(storage_diffs) AS diff FROM usable_updates)
WHERE diff.address IS NOT NULL AND len(diff.storage_entries) > 0
GROUP BY ALL

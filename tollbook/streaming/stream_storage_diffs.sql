-- Storage totals per contract once all updates have arrived.
-- uses: storage_diffs_load
SELECT
    contract,
    count(*) AS n_blocks,
    sum(updates_per_block)::BIGINT AS n_updates,
    max(block_number) AS last_block
FROM storage_diffs_load
GROUP BY ALL

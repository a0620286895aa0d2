-- One row per block whose state update has a list of diffs and no error.
SELECT DISTINCT ON (block_number) block_number, state_diff.storage_diffs AS storage_diffs
FROM state_updates
WHERE error IS NULL AND state_diff.storage_diffs IS NOT NULL

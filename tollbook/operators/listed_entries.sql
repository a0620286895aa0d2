-- Every storage entry that names its slot, with its place in the block.
-- uses: usable_updates
WITH diffs AS (
    SELECT
        block_number,
        unnest(storage_diffs) AS diff,
        generate_subscripts(storage_diffs, 1) AS nth_diff
    FROM usable_updates
), entries AS (
    SELECT
        block_number, nth_diff, diff.address AS address,
        unnest(diff.storage_entries) AS entry,
        generate_subscripts(diff.storage_entries, 1) AS nth_entry
    FROM diffs
)
SELECT
    block_number, nth_diff, nth_entry,
    regexp_replace(lower(address), '^0x0*([0-9a-f])', '0x\1') AS contract,
    entry.key AS storage_key,
    entry.value AS storage_value
FROM entries
WHERE address IS NOT NULL AND entry.key IS NOT NULL

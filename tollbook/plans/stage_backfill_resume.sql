-- What each batch of 100 blocks holds, and which of two runs is due to load it.
-- uses: exclusive_steps_load, storage_diffs_load
WITH span AS (
    SELECT min(block_number) AS low, max(block_number) AS high FROM block_headers
), stored AS (
    SELECT block_number, individual_steps FROM exclusive_steps_load
    UNION ALL BY NAME
    SELECT block_number, updates_per_block FROM storage_diffs_load
), batched AS (
    SELECT *, (block_number - low) // 100 AS batch, (high - low) // 100 + 1 AS n_batches
    FROM stored JOIN span ON block_number BETWEEN low AND high
)
SELECT
    low + 100 * batch AS first_block,
    least(low + 100 * batch + 99, high) AS last_block,
    if(batch < n_batches // 2, 1, 2) AS loaded_by,
    count(individual_steps) AS n_calls,
    coalesce(sum(individual_steps), 0)::BIGINT AS own_steps,
    count(updates_per_block) AS n_diff_rows,
    coalesce(sum(updates_per_block), 0)::BIGINT AS n_updates
FROM batched
GROUP BY ALL

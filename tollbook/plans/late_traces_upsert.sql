-- The calls whose own steps differ between a load of the punctual calls and a load of all.
-- uses: linked_calls
WITH punctual AS (
    SELECT * FROM linked_calls WHERE epoch_us(indexed_at) - epoch_us(block_time) <= 3600e6
), first_load AS (
    SELECT p.block_number, p.trace_id, (p.steps - coalesce(sum(c.steps), 0))::BIGINT AS own_steps
    FROM punctual p
    LEFT JOIN punctual c ON c.block_number = p.block_number AND c.parent_id = p.trace_id
    GROUP BY p.block_number, p.trace_id, p.steps
)
SELECT
    block_number, trace_id,
    if(own_steps IS NULL, 'insert', 'update') AS change,
    own_steps AS old_individual_steps,
    individual_steps AS new_individual_steps
FROM linked_calls LEFT JOIN first_load USING (block_number, trace_id)
WHERE own_steps IS DISTINCT FROM individual_steps

-- Every call paired with itself, at distance 0, and with each call above it.
-- uses: linked_calls
WITH RECURSIVE above AS (
    SELECT
        block_number, trace_id, address, 0 AS distance, parent_id AS next_id,
        trace_id AS ancestor_id, address AS ancestor_address, function AS ancestor_function
    FROM linked_calls
    UNION ALL
    SELECT
        a.block_number, a.trace_id, a.address, a.distance + 1, p.parent_id,
        p.trace_id, p.address, p.function
    FROM above a JOIN linked_calls p ON p.block_number = a.block_number AND p.trace_id = a.next_id
)
SELECT * EXCLUDE (next_id) FROM above

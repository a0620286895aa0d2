-- The calls whose nearest ancestor in the same contract is not their parent.
-- uses: call_ancestors
SELECT
    block_number, trace_id,
    address AS contract,
    arg_min(ancestor_id, a.distance) AS ancestor_id,
    min(a.distance) AS distance
FROM call_ancestors a
WHERE a.distance > 0 AND ancestor_address = address
GROUP BY 1, 2, 3
HAVING min(a.distance) > 1

-- Every flaw of every call.
-- uses: linked_calls
SELECT * FROM (
    SELECT
        block_number, trace_id,
        unnest([
            if(n_steps IS NULL, 'null_steps', NULL),
            if(individual_steps < 0, 'negative_steps', NULL),
            if(parent_id IS NULL AND len(path) >= 3 AND path[-1] NOT IN ('v', 'f'), 'orphan', NULL),
            if(parent_id IS NOT NULL AND caller_address IS DISTINCT FROM parent_address,
                'wrong_caller', NULL)
        ]) AS defect,
        address AS contract
    FROM linked_calls
)
WHERE defect IS NOT NULL

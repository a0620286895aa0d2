-- Calls and steps per chain of functions.
-- uses: linked_calls, call_ancestors
WITH stacks AS (
    SELECT
        block_number, trace_id,
        string_agg(coalesce(ancestor_function, '?'), ';' ORDER BY distance DESC) AS call_stack
    FROM call_ancestors
    GROUP BY ALL
)
SELECT
    call_stack,
    count(*) AS n_calls,
    sum(individual_steps)::BIGINT AS own_steps,
    sum(steps)::BIGINT AS inclusive_steps
FROM stacks JOIN linked_calls USING (block_number, trace_id)
GROUP BY ALL

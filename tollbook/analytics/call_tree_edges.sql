-- Every call with its parent and its number of children.
-- uses: linked_calls
SELECT block_number, trace_id, path[-1] AS last_segment, parent_id, n_children FROM linked_calls

-- Every call's root and depth, and the size of its subtree.
-- uses: call_ancestors
SELECT * FROM (
    SELECT
        block_number, trace_id,
        arg_max(ancestor_id, distance) AS root_id,
        max(distance) AS call_depth
    FROM call_ancestors
    GROUP BY 1, 2
) JOIN (
    SELECT
        block_number, ancestor_id AS trace_id,
        count(*) AS subtree_calls,
        count(DISTINCT address) AS subtree_contracts,
        max(distance) AS subtree_height
    FROM call_ancestors
    GROUP BY 1, 2
) USING (block_number, trace_id)

-- Every call's place in its block by path.
-- uses: mainnet_calls
SELECT
    block_number, trace_id,
    row_number() OVER (PARTITION BY block_number ORDER BY path) AS path_position,
    len(path)::INTEGER AS n_segments
FROM mainnet_calls

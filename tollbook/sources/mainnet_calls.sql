-- One row per mainnet call, with flat resources and canonical addresses.
SELECT DISTINCT ON (block_number, trace_id)
    *,
    execution_resources.n_steps AS n_steps,
    coalesce(execution_resources.n_steps, 0) AS steps,
    regexp_replace(lower(contract), '^0x0*([0-9a-f])', '0x\1') AS address,
    regexp_replace(lower(caller), '^0x0*([0-9a-f])', '0x\1') AS caller_address,
    string_split(trace_id, '_') AS path,
    NOT regexp_matches(trace_id, '[vf]') AS is_execution
FROM traces
WHERE chain_id = 'mainnet'

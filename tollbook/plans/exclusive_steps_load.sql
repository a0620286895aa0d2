-- Every call with the steps it spent itself.
-- uses: linked_calls
SELECT
    block_number, trace_id, tx_hash, trace_type, caller, contract, function, steps, individual_steps
FROM linked_calls

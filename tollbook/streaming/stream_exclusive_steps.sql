-- Every call's own steps once all calls have arrived.
-- uses: linked_calls
SELECT block_number, trace_id, contract, steps, individual_steps FROM linked_calls

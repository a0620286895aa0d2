-- One row per mainnet transaction, with flat resources and a canonical sender.
SELECT DISTINCT ON (tx_hash)
    *,
    execution_resources.n_steps AS n_steps,
    regexp_replace(lower(sender), '^0x0*([0-9a-f])', '0x\1') AS sender_address,
    make_timestamp(epoch_us(block_time)) AS utc_time
FROM chain_transactions
WHERE chain_id = 'mainnet'

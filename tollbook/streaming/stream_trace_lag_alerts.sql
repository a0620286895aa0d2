-- The paid transactions without a call indexed within an hour of them.
-- uses: mainnet_calls, mainnet_transactions
SELECT tx_hash, block_number, indexed_at, actual_fee
FROM mainnet_transactions t
WHERE actual_fee > 0 AND NOT EXISTS (
    SELECT 1 FROM mainnet_calls c
    WHERE c.block_number = t.block_number AND c.tx_hash = t.tx_hash
        AND abs(epoch_us(c.indexed_at) - epoch_us(t.indexed_at)) <= 3600e6
)
